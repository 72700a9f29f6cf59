"""Input table schemas, as Spark DDL strings."""

# The device feeds. Each is a column of ``device_logs`` and an ``activity_type`` in the documents.
ACTIVITY_TYPES = ("steps", "squats", "pushups")

READINGS_SCHEMA = "array<struct<device: string, quantity: bigint>>"

_UPLOADS_SCHEMA = """
    device string, city_code bigint, log_date date, steps bigint, squats bigint, pushups bigint,
    received_at timestamp_ntz"""

TABLE_SCHEMAS = {
    "topic_records": """
        topic string, partition_no bigint, offset_no bigint, broker_time timestamp_ntz,
        payload string""",
    "activity_docs": f"""
        doc_id string, epoch_s double, city_code bigint, region string, activity_type string,
        activity {READINGS_SCHEMA}""",
    "access_docs": """
        doc_id string, epoch_s double, city_code bigint, place_id bigint, typology string,
        region string, accesses double""",
    "device_logs": _UPLOADS_SCHEMA,
    "wearable_logs": _UPLOADS_SCHEMA,
    "municipalities": """
        istat bigint, municipality string, province string, region string, population bigint,
        coords struct<lat: double, lng: double>, sporty_pop decimal(3,2)""",
    "places": "place_id bigint, place_name string, typology string, istat bigint",
    "place_origins": """
        place_id bigint, feature_id bigint, mapped_name string, lat double, lng double""",
    "survey_rows": """
        territory string, answer string, measure_code string, survey_year int,
        amount decimal(9,1)""",
    "search_interest": """
        search_date date, region string, sport bigint, palestra bigint, nuoto bigint""",
    "map_features": "feature_id bigint, tags map<string, string>, lat double, lng double",
    "boundaries": """
        boundary_id bigint, admin_level string, istat bigint, reg_name string, geojson string""",
    "register_files": "file_id bigint, kind string, body string",
    "region_aliases": "alias_name string, region string",
}
