CAST(try_strptime(
    nullif(lpad(regexp_extract($text, '^[ \t]*([0-9]{1,4})-[A-Za-z]+-[0-9]', 1), 4, '0'), '0000')
    || regexp_extract($text, '-[A-Za-z]+-')
    || ltrim(regexp_extract($text, '-[A-Za-z]+-([0-9]+)', 1), '0'),
    ['%Y-%b-%d', '%Y-%B-%d']) AS DATE)
