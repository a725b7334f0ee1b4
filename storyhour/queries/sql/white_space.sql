-- The characters that trimming removes.
SELECT string_agg(chr(code::integer), '')
FROM range(1, 12289) AS points(code)
WHERE regexp_full_match(chr(code::integer), '[\x09-\x0d\x1c-\x1f\pZ]')
    AND code NOT IN (160, 8199, 8239)
