-- uses: reports/stored_facts
SELECT * FROM (SELECT DATE '2024-01-15' AS day) LEFT JOIN stored_facts USING (day)
