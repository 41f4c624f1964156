WITH statements AS (SELECT DISTINCT * FROM txn_statements JOIN txn_headers USING (tx_id)),
writes AS (SELECT * FROM statements WHERE kind = 'set_name' AND length(nombre) <= 100),
seen AS (
    SELECT reads.seq, reads.tx_id, reads.id_usuario,
           coalesce(other.nombre, usuario.nombre) AS nombre, other.seq AS source_seq
    FROM statements AS reads
    JOIN usuario ON usuario.id_usuario = reads.id_usuario
    ANTI JOIN writes AS own
           ON own.id_usuario = reads.id_usuario AND own.tx_id = reads.tx_id AND own.seq < reads.seq
    LEFT JOIN writes AS other
           ON other.id_usuario = reads.id_usuario AND other.tx_id != reads.tx_id
          AND other.outcome = 'COMMIT' AND other.ended_at <= reads.issued_at
    WHERE reads.kind = 'read' AND reads.isolation_level = 'READ COMMITTED'
    QUALIFY row_number() OVER (
        PARTITION BY reads.seq ORDER BY other.ended_at DESC, other.tx_id DESC, other.seq DESC
    ) = 1
)
SELECT *, lag(seq) OVER rereads AS earlier_seq, lag(nombre) OVER rereads AS earlier_nombre
FROM seen
WINDOW rereads AS (PARTITION BY tx_id, id_usuario ORDER BY seq)
QUALIFY nombre != earlier_nombre
