WITH counts AS (
    SELECT date_trunc('minute', ts) AS window_start, url, count(*) AS cnt
    FROM pageviews
    WHERE url IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
)
SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, url))::INTEGER AS rank_no, url, cnt
FROM counts
QUALIFY rank_no <= 5
