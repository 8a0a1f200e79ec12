-- with: kpi_monthly_company
-- A rank is the number of better rows, plus the mean position within the tie.
WITH figures AS MATERIALIZED (
    SELECT
        company_name, region_type,
        coalesce(sum(saidi_hours_per_customer), 0) AS saidi_ytd,
        avg(saifi_interruptions_per_customer) AS saifi_avg,
        avg(caidi_minutes_per_interruption) AS caidi_avg,
        avg(total_loss_pct) AS total_loss_pct_avg,
        avg(non_technical_loss_pct) AS non_technical_loss_pct_avg,
        avg(collection_efficiency_pct) AS collection_efficiency_pct_avg,
        avg(meter_read_completeness_pct) AS meter_read_completeness_pct_avg,
        avg(data_quality_score_pct) AS data_quality_score_pct_avg
    FROM kpi_monthly_company
    GROUP BY ALL
),
measures AS (
    SELECT
        company_name, region_type,
        unnest([1, 2, 3, 4, 5]) AS measure,
        unnest([
            saidi_ytd, total_loss_pct_avg, non_technical_loss_pct_avg,
            -collection_efficiency_pct_avg, -data_quality_score_pct_avg
        ]) AS value
    FROM figures
),
ranks AS (
    SELECT
        own.company_name, own.region_type, own.measure,
        count(*) FILTER (rival.value < own.value)
            + (count(*) FILTER (rival.value = own.value) + 1) / 2 AS place
    FROM measures AS own
    JOIN measures AS rival ON rival.measure = own.measure AND rival.value <= own.value
    GROUP BY ALL
),
scores AS (
    SELECT
        company_name, region_type,
        max(place) FILTER (measure = 1) AS saidi_ytd_rank,
        max(place) FILTER (measure = 2) AS total_loss_pct_avg_rank,
        max(place) FILTER (measure = 3) AS non_technical_loss_pct_avg_rank,
        max(place) FILTER (measure = 4) AS collection_efficiency_pct_avg_rank,
        max(place) FILTER (measure = 5) AS data_quality_score_pct_avg_rank,
        avg(place) AS benchmark_score
    FROM ranks
    GROUP BY ALL
)
SELECT
    *,
    rank() OVER (ORDER BY benchmark_score)
        + (count(*) OVER (PARTITION BY benchmark_score) - 1) // 2 AS overall_rank
FROM figures
JOIN scores USING (company_name, region_type)
