SELECT * EXCLUDE (stamp, has_cyrillic), try_strptime(stamp[1:8], '%Y%m%d')::DATE AS file_date,
       if(file_date IS NULL, NULL, TRY_CAST(stamp[10:11] AS INT)) AS file_hour, has_cyrillic
FROM (SELECT message_id, thread_id, payload.mimeParts[2].body.attachmentId AS attachment_id,
             payload.mimeParts[2].mimeType AS file_type,
             [h.value FOR h IN payload.headers IF h.name = 'Return-Path'][1] AS sender,
             nullif(regexp_extract(payload.mimeParts[2].filename, '(.+)\.(csv|zip)', 1), '') AS file_stem,
             nullif(regexp_extract(snippet, if(ru, 'Идентификатор отчета', 'Report ID') || ': (\w+)', 1), '') AS report_id,
             nullif(regexp_extract(snippet, if(ru, 'Название отчета', 'Report Name') || ': [REPORT]*(!_\w+)', 1), '')
                 AS report_name,
             nullif(regexp_extract(snippet, if(ru, 'Аккаунт', 'Account') || ': \D*(\d+)\)', 1), '') AS account_ref,
             nullif(regexp_extract(snippet, if(ru, 'Имя файла', 'File Name') || ':\s+(.+)\.(csv|zip)', 1), '') AS body_stem,
             regexp_extract(file_stem, '20\d\d[01]\d[0-3]\d_[0-2]\d[0-5]\d[0-5]\d') AS stamp,
             coalesce(regexp_matches(snippet, '[\x{0400}-\x{04FF}]'), false) AS has_cyrillic
      FROM (SELECT DISTINCT ON (message_id) *, contains(snippet, 'Идентификатор отчета') AS ru
            FROM mail_messages WHERE list_has_any(label_ids, ['reports_cm', 'reports_dv'])))
