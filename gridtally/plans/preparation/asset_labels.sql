SELECT
    feeder_id, company AS company_name,
    printf('FDR-%04d', row_number() OVER (ORDER BY company, feeder_id)) AS asset_id,
    printf(
        '%s_%03d',
        upper(left(company, 3)),
        row_number() OVER (PARTITION BY company ORDER BY feeder_id)
    ) AS feeder_label
FROM feeders
