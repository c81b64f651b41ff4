-- uses: bulk_load_wide
SELECT unnest(['news_tables', 'news_report_table']) AS table_name, * FROM bulk_load_wide
