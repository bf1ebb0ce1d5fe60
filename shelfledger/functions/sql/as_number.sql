CASE WHEN regexp_full_match($text, '[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*')
     THEN TRY_CAST(regexp_replace($text, '[ \t]', '', 'g') AS DOUBLE) END
