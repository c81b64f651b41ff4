-- uses: bulk_load
SELECT *, NULL::VARCHAR AS source_description, NULL::TIMESTAMP AS report_generated_at
FROM bulk_load
