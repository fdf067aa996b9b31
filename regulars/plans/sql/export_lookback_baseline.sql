SELECT buid || '|' || piid AS raw_line
FROM lookback_set
WHERE regexp_full_match(buid, '[^|\r\n]+') AND regexp_full_match(piid, '[^|\r\n]+')
