SELECT _ord, study_id, nullif(array_to_string(list_transform(regexp_extract_all(lower(trim(adverse_event_name, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))), '\p{L}+|\P{L}+'), lambda p: CASE WHEN regexp_matches(p, '^\p{L}') THEN upper(p[1]) || lower(p[2:]) ELSE p END), ''), 'Nan') AS ae_name_clean FROM adverse_events
