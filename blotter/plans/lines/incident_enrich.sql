SELECT msg_offset, offense_code, category, is_index, month, concat_ws('_', month, category, district) AS stats_key
FROM topic_incidents
