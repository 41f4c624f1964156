WITH claims AS (
    SELECT tx_id, id_usuario, ended_at, min(issued_at) AS started_at
    FROM txn_statements
    JOIN txn_headers USING (tx_id)
    WHERE kind IN ('set_name', 'set_active')
    GROUP BY tx_id, id_usuario, ended_at
    HAVING started_at < ended_at
),
at_start AS (
    SELECT id_usuario, count(*) AS holding
    FROM claims AS own
    JOIN claims AS other USING (id_usuario)
    WHERE other.started_at <= own.started_at AND own.started_at < other.ended_at
    GROUP BY id_usuario, own.tx_id
)
SELECT id_usuario, count(*) AS claims, max(holding) AS peak_claims,
       count(*) FILTER (holding > 1) AS contended
FROM at_start
GROUP BY id_usuario
