-- uses: folded_lines
WITH daily AS (
    SELECT ma_dv, paid_at::DATE AS valid_from, gia_ban
    FROM folded_lines
    WHERE ma_dv IS NOT NULL AND gia_ban IS NOT NULL AND paid_at IS NOT NULL
    GROUP BY ma_dv, valid_from, gia_ban
    QUALIFY row_number() OVER (
        PARTITION BY ma_dv, valid_from ORDER BY count(*) DESC, gia_ban DESC) = 1
), changes AS (
    FROM daily
    QUALIFY gia_ban IS DISTINCT FROM lag(gia_ban) OVER (PARTITION BY ma_dv ORDER BY valid_from)
)
SELECT ma_dv, (row_number() OVER history)::INT AS version_no, gia_ban, valid_from,
    lead(valid_from) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW history AS (PARTITION BY ma_dv ORDER BY valid_from)
