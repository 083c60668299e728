WITH bounds AS (
    SELECT unnest([10, 30, 60, 120, 300]) AS bound_seconds
), reaches AS (
    SELECT *, proc_time - to_seconds(bound_seconds) AS earliest, proc_time + to_seconds(bound_seconds) AS latest
    FROM unenriched_items, bounds
), counted AS (
    SELECT
        bound_seconds,
        (SELECT count(*) FROM brands b WHERE b.id = i.brand_id AND b.proc_time BETWEEN i.earliest AND i.latest)
        * (SELECT count(*) FROM tax_status t WHERE t.id = i.tax_status_id AND t.proc_time BETWEEN i.earliest AND i.latest)
            AS matches
    FROM reaches i
)
SELECT
    bound_seconds,
    count(*) FILTER (matches = 0) AS lost_items,
    count(*) FILTER (matches = 1) AS single_items,
    count(*) FILTER (matches > 1) AS multiplied_items,
    coalesce(sum(matches), 0)::BIGINT AS output_rows
FROM bounds
LEFT JOIN counted USING (bound_seconds)
GROUP BY bound_seconds
