-- uses: land_topic_csv
SELECT nullif(nullif(COLUMNS(*), 'NULL'), '\N') AS "\0" FROM land_topic_csv
