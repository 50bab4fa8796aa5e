"""Explicit schemas for the landing tables, which are read without schema inference."""

_ADS_RECORD = """STRUCT<
    customer: STRUCT<resourceName: STRING, id: STRING, descriptiveName: STRING, currencyCode: STRING>,
    campaign: STRUCT<resourceName: STRING, id: STRING, name: STRING>,
    adGroup: STRUCT<resourceName: STRING, id: STRING, name: STRING, status: STRING>,
    segments: STRUCT<date: STRING>,
    metrics: STRUCT<
        impressions: STRING, clicks: STRING, averageCpm: DOUBLE, activeViewImpressions: STRING, videoViews: STRING,
        videoQuartileP25Rate: DOUBLE, videoQuartileP50Rate: DOUBLE,
        videoQuartileP75Rate: DOUBLE, videoQuartileP100Rate: DOUBLE,
        conversions: DOUBLE, conversionsValue: DOUBLE, activeViewViewability: DOUBLE,
        contentRankLostImpressionShare: DOUBLE, searchRankLostImpressionShare: DOUBLE,
        costMicros: STRING, interactions: STRING, engagements: STRING, allConversions: DOUBLE,
        viewThroughConversions: STRING, crossDeviceConversions: DOUBLE>,
    genderView: STRUCT<resourceName: STRING>,
    ageRangeView: STRUCT<resourceName: STRING>,
    keywordView: STRUCT<resourceName: STRING>,
    adGroupCriterion: STRUCT<displayName: STRING, negative: BOOLEAN>,
    requestTag: STRING>"""

SCHEMAS = {
    "ad_accounts": """
        account_id BIGINT, client_customer STRING, descriptive_name STRING, currency_code STRING,
        time_zone STRING, manager BOOLEAN, status STRING, manager_id BIGINT""",
    "ads_pages": f"""
        page_id BIGINT, account_id BIGINT, report STRING, page_no INT, page_token STRING,
        next_page_token STRING, fetched_at TIMESTAMP_NTZ, results ARRAY<{_ADS_RECORD}>""",
    "resume_tokens": """
        script STRING, dataset STRING, table_name STRING, token STRING, client_name STRING,
        client_id STRING, saved_at TIMESTAMP_NTZ""",
    "insight_lines": """
        line_id BIGINT, pull_date DATE, report_level STRING, grain STRING, breakdown STRING, payload STRING""",
    "stored_insights": """
        account_id BIGINT, account_name STRING, account_currency STRING, campaign_id BIGINT,
        campaign_name STRING, adset_id BIGINT, adset_name STRING, date_start DATE, date_stop DATE,
        impressions BIGINT, reach BIGINT, frequency DOUBLE, clicks BIGINT, inline_link_clicks BIGINT,
        spend DOUBLE, video_play_actions DOUBLE, video_p25_watched_actions DOUBLE,
        video_p50_watched_actions DOUBLE, video_p75_watched_actions DOUBLE, video_p100_watched_actions DOUBLE,
        actions ARRAY<STRUCT<action_type: STRING, value: BIGINT, PC: DOUBLE, PV: DOUBLE>>""",
    "media_plan": """
        campaign_name STRING, campaign_cm STRING, campaign_id BIGINT, vendor STRING,
        start_date DATE, end_date DATE, budget DOUBLE""",
    "report_registry": "report_id STRING, route STRING, target STRING",
    "link_registry": "entry_id BIGINT, report_id STRING, route STRING, target STRING",
    "target_tables": "target STRING, column_list STRING, type_list STRING",
    "mail_messages": """
        message_id STRING, thread_id STRING, label_ids ARRAY<STRING>, received_at TIMESTAMP_NTZ, snippet STRING,
        payload STRUCT<
            headers: ARRAY<STRUCT<name: STRING, value: STRING>>,
            mimeParts: ARRAY<STRUCT<mimeType: STRING, filename: STRING, body: STRUCT<attachmentId: STRING>>>>""",
    "mail_attachments": "attachment_id STRING, message_id STRING, file_type STRING, data_b64 STRING",
    "report_files": """
        file_id BIGINT, report_id STRING, report_name STRING, layout STRING, profile_id BIGINT,
        list_page INT, list_pos INT, fetched_at TIMESTAMP_NTZ, body STRING""",
    "ad_events": """
        event_id BIGINT, event_time TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, event_type STRING,
        account_id BIGINT, campaign_id BIGINT, ad_group_id BIGINT, user_id BIGINT, impression_id BIGINT,
        network STRING, device_platform STRING, country STRING, region_name STRING, gender_code STRING,
        age_code STRING, keyword STRING, viewable BOOLEAN, watched_pct INT, cost_micros BIGINT,
        action_type STRING, action_value DOUBLE""",
}
