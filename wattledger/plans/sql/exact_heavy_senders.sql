-- uses: labelled_lines
SELECT feed, serial AS meter_id, (sum(count(*)) OVER (PARTITION BY feed))::BIGINT AS feed_lines,
       count(*) AS estimated_lines
FROM labelled_lines WHERE feed IN ('energy', 'power') AND trim(serial, ' ') != ''
GROUP BY feed, serial QUALIFY 100 * estimated_lines >= feed_lines
