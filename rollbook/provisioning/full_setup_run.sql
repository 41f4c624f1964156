WITH numbers AS (SELECT row_number() OVER () AS n FROM usuario),
accounts AS (
    SELECT n, n % 7 = 0 OR n % 5 = 0 AS inactive,
           TIMESTAMP '2025-10-17' - to_days(n % 365) + to_seconds(n % 86400) AS login
    FROM numbers
),
busy_statuses AS (
    SELECT inactive
    FROM accounts
    WHERE CAST(login AS DATE) = DATE '2025-05-20'
    GROUP BY inactive
    HAVING count(*) > 273
),
counts AS (
    SELECT count(*) + 1 AS usuario,
           count(*) AS credencial_acceso,
           2::BIGINT AS estado,
           0::BIGINT AS log_errores,
           0::BIGINT AS orphan_credentials,
           least(count(*), 10) AS latest_password_changes,
           count(*) FILTER (login BETWEEN TIMESTAMP '2025-05-15 04:24:00'
                                      AND TIMESTAMP '2025-05-15 06:25:00') AS sessions_between,
           count(*) FILTER (n % 20 = 0) AS users_requiring_reset,
           (SELECT count(*) FROM busy_statuses) AS session_status_counts,
           count(*) AS reset_status_view,
           count(*) + 1 AS public_users_view,
           count(*) AS safe_credentials_view,
           0::BIGINT AS recent_errors
    FROM accounts
)
SELECT output_name, row_count
FROM counts UNPIVOT (row_count FOR output_name IN (COLUMNS(*)))
