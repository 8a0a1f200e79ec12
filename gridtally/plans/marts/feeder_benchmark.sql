-- with: feeder_monthly_kpis
WITH figures AS MATERIALIZED (
    SELECT
        feeder_id, company_name, region_type,
        round(sum(saidi_hours_per_customer), 9) AS saidi_ytd,
        round(avg(total_loss_pct), 9) AS total_loss_pct_avg,
        round(avg(non_technical_loss_pct), 9) AS non_technical_loss_pct_avg,
        round(avg(collection_efficiency_pct), 9) AS collection_efficiency_pct_avg
    FROM feeder_monthly_kpis
    WHERE feeder_id IN (SELECT feeder_id FROM feeders WHERE connected_customers > 0)
    GROUP BY ALL
),
measures AS (
    SELECT
        feeder_id,
        unnest([1, 2, 3, 4]) AS measure,
        unnest([
            saidi_ytd, total_loss_pct_avg, non_technical_loss_pct_avg,
            -collection_efficiency_pct_avg
        ]) AS value
    FROM figures
),
ranks AS (
    SELECT
        feeder_id, measure,
        rank() OVER (PARTITION BY measure ORDER BY value)
            + (count(*) OVER (PARTITION BY measure, value) - 1) / 2 AS place
    FROM measures
    WHERE value IS NOT NULL
),
scores AS (
    SELECT
        feeder_id,
        max(place) FILTER (measure = 1) AS saidi_ytd_rank,
        max(place) FILTER (measure = 2) AS total_loss_pct_avg_rank,
        max(place) FILTER (measure = 3) AS non_technical_loss_pct_avg_rank,
        max(place) FILTER (measure = 4) AS collection_efficiency_pct_avg_rank,
        avg(place) AS benchmark_score
    FROM ranks
    GROUP BY ALL
)
SELECT
    *,
    rank() OVER (ORDER BY benchmark_score)
        + (count(*) OVER (PARTITION BY benchmark_score) - 1) // 2 AS overall_rank
FROM figures
JOIN scores USING (feeder_id)
