-- with: feeder_monthly_kpis
-- With two inputs the best mix is one undominated peer, or a blend of two on the feeder's ray.
WITH units AS MATERIALIZED (
    SELECT feeder_id, region_type, sum(saidi_hours_per_customer) AS x, avg(total_loss_pct) AS y
    FROM feeder_monthly_kpis
    GROUP BY ALL
    HAVING x > 0 AND y > 0
),
undominated AS (
    FROM units QUALIFY y = min(y) OVER (PARTITION BY region_type ORDER BY x, y)
),
mixes AS (
    SELECT own.*, greatest(a.x / own.x, a.y / own.y) AS share
    FROM units AS own
    JOIN undominated AS a USING (region_type)
    UNION ALL
    SELECT own.*, (a.x * b.y - a.y * b.x) / (own.x * (b.y - a.y) - own.y * (b.x - a.x))
    FROM units AS own
    JOIN undominated AS a ON a.region_type = own.region_type AND a.y / a.x < own.y / own.x
    JOIN undominated AS b ON b.region_type = own.region_type AND b.y / b.x > own.y / own.x
)
SELECT feeder_id, region_type, x AS saidi_ytd, y AS total_loss_pct_avg, min(share) AS efficiency
FROM mixes
GROUP BY ALL
