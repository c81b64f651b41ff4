-- uses: news_report
SELECT (row_number() OVER (
    ORDER BY title_x NULLS FIRST, source_x NULLS FIRST, publishedat_x NULLS FIRST, url NULLS FIRST,
        title_y NULLS FIRST, source_y NULLS FIRST, publishedat_y NULLS FIRST
))::INTEGER AS row_no, *
FROM news_report
QUALIFY row_no <= 5
