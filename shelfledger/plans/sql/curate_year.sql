-- uses: curate_all_years
SELECT * EXCLUDE (Year) FROM curate_all_years WHERE Year = 2022
