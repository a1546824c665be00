-- uses: labelled_lines
SELECT * FROM labelled_lines WHERE feed = 'register'
