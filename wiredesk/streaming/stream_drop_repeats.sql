-- uses: decoded_messages
SELECT DISTINCT title, source, publishedat, url FROM decoded_messages WHERE url IS NOT NULL
