-- uses: reports/facts_of_one_day as facts, reports/upserted_stats
SELECT * FROM upserted_stats
