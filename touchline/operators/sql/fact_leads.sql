-- uses: leads
SELECT * FROM fact_leads
