-- uses: reports/facts_of_all_days as facts, reports/upserted_stats
SELECT * FROM upserted_stats
