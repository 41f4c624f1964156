WITH locks AS (
    SELECT tx_id, id_usuario, began_at, ended_at, min(seq) AS seq
    FROM txn_statements
    JOIN txn_headers USING (tx_id)
    WHERE kind IN ('set_name', 'set_active')
    GROUP BY ALL
)
SELECT a.tx_id AS tx_a, b.tx_id AS tx_b, count(*) AS shared_users
FROM locks AS a
JOIN locks AS b USING (id_usuario)
WHERE a.tx_id < b.tx_id AND a.began_at < b.ended_at AND b.began_at < a.ended_at
GROUP BY a.tx_id, b.tx_id
HAVING list(id_usuario ORDER BY a.seq) != list(id_usuario ORDER BY b.seq)
