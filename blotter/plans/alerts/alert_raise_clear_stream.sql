WITH changes AS (
    SELECT * FROM kept_incidents
    QUALIFY (percentage > 40) <> lag(percentage > 40, 1, false) OVER (PARTITION BY district, week ORDER BY msg_offset)
)
SELECT msg_offset, district, timezone('UTC', epoch_ms(week)) AS window_start,
    if(percentage > 40, 'raise', 'clear') AS change,
    row_number() OVER (PARTITION BY district, week ORDER BY msg_offset) AS change_no, total, index_crimes
FROM changes
