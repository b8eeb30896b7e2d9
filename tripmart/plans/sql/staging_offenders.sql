-- uses: staging_verdicts
SELECT * EXCLUDE (failed) FROM staging_verdicts WHERE failed
