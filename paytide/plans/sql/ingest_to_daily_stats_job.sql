-- uses: plans/facts_of_touched_days as facts, reports/day_measures
SELECT * FROM day_measures
