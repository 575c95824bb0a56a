-- uses: leads
SELECT * FROM channels
