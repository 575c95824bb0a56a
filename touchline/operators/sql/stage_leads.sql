-- uses: leads
SELECT * FROM staged_leads
