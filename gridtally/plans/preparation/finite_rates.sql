-- Each company's planning assumptions, with only their finite figures.
SELECT company, CASE WHEN isfinite(COLUMNS('_kwh$|_rate$')) THEN COLUMNS('_kwh$|_rate$') END
FROM company_rates
