-- The customers of all of a company's feeders, in any region.
SELECT company AS company_name, sum(connected_customers) AS customers FROM feeders GROUP BY ALL
