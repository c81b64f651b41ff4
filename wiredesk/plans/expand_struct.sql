-- uses: decoded_messages
SELECT title, source, publishedat, url FROM decoded_messages
