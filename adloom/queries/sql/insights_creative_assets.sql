SELECT line_id, breakdown,
       if(json_type(j, '$.title_asset') = 'OBJECT', coalesce(j ->> '$.title_asset.text', 'Text missing'), NULL) AS title,
       if(json_type(j, '$.body_asset') = 'OBJECT', coalesce(j ->> '$.body_asset.text', 'Text missing'), NULL) AS body,
       j ->> '$.link_url_asset.website_url' AS link_url,
       j ->> '$.image_asset.url' AS img_url, j ->> '$.image_asset.name' AS img_name,
       {{decimal: j ->> '$.website_ctr[0].value'}} AS website_ctr
FROM {{insight_objects}}
WHERE j IS NOT NULL AND breakdown IN ('adtitle', 'adbody', 'targetlink', 'adimage')
