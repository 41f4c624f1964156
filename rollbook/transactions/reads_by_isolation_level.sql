WITH statements AS (SELECT DISTINCT * FROM txn_statements JOIN txn_headers USING (tx_id)),
reads AS (
    SELECT seq, tx_id, id_usuario,
           if(isolation_level = 'READ COMMITTED', issued_at,
              arg_min(issued_at, seq) OVER (PARTITION BY tx_id)) AS cut
    FROM statements
    WHERE kind = 'read'
),
seen AS (
    SELECT reads.seq, writes.nombre, writes.seq AS source_seq
    FROM reads
    JOIN statements AS writes USING (id_usuario)
    WHERE kind = 'set_name' AND length(writes.nombre) <= 100
      AND if(writes.tx_id = reads.tx_id,
             writes.seq < reads.seq, outcome = 'COMMIT' AND ended_at <= cut)
    QUALIFY row_number() OVER (
        PARTITION BY reads.seq
        ORDER BY writes.tx_id = reads.tx_id DESC, ended_at DESC, writes.tx_id DESC, writes.seq DESC
    ) = 1
)
SELECT seq, tx_id, id_usuario, coalesce(seen.nombre, usuario.nombre) AS nombre, source_seq
FROM reads
JOIN usuario USING (id_usuario)
LEFT JOIN seen USING (seq)
