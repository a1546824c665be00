-- uses: stored_sites
SELECT * FROM stored_sites
