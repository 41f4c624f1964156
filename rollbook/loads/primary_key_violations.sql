SELECT seq, wanted_id,
       if(wanted_id IN (SELECT id_usuario FROM usuario), 'stored', 'batch') AS conflict,
       min(seq) OVER (PARTITION BY wanted_id) AS first_seq
FROM (SELECT DISTINCT seq, wanted_id FROM user_batch WHERE wanted_id != 0)
QUALIFY first_seq < seq OR wanted_id IN (SELECT id_usuario FROM usuario)
