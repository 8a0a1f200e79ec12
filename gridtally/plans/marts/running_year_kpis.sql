-- with: kpi_monthly_unsplit
WITH dated AS (
    SELECT *, try_cast(month || '-01' AS DATE) AS first_day
    FROM kpi_monthly_unsplit
    WHERE regexp_full_match(month, '\d{4}-(0[1-9]|1[0-2])') AND month >= '0001'
),
spans AS (
    SELECT
        now.month, company_name, region_type,
        year(past.first_day) = year(now.first_day) AS this_year,
        past.saidi_hours_per_customer AS saidi, past.saifi_interruptions_per_customer AS saifi,
        past.energy_injected_mwh AS injected, injected - past.energy_billed_mwh AS lost
    FROM dated AS now
    JOIN dated AS past USING (company_name, region_type)
    WHERE date_diff('month', past.first_day, now.first_day) BETWEEN 0 AND 11
)
SELECT
    month, company_name, region_type,
    coalesce(sum(saidi) FILTER (this_year), 0) AS saidi_year_to_date,
    coalesce(sum(saifi) FILTER (this_year), 0) AS saifi_year_to_date,
    sum(lost) FILTER (this_year) / nullif(sum(injected) FILTER (this_year), 0) * 100
        AS loss_pct_year_to_date,
    coalesce(sum(saidi), 0) AS saidi_last_12_months,
    coalesce(sum(saifi), 0) AS saifi_last_12_months,
    sum(lost) / nullif(sum(injected), 0) * 100 AS loss_pct_last_12_months,
    count(*) AS months_covered
FROM spans
GROUP BY ALL
