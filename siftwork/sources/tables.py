"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "forum_comments": """
        comment_id bigint, author string, body string, created_utc bigint, controversiality int,
        edited string, author_flair_css_class string, author_flair_text string, link_id string,
        parent_id string, score int""",
    "source_lines": "line_id bigint, feed string, raw_line string",
    "search_phrases": "phrase_id bigint, phrase string",
    "impression_items": "impression_id string, item_id bigint, click int",
    "impressions": """
        impression_id string, geo int, site_id bigint, user_uuid string, adunit_id string,
        reference_url string, timestamp_impression string, uvh string""",
    "article_terms": """
        row_id bigint, item_id bigint, keywords string, keywords_score string, concepts string,
        concepts_score string""",
    "visits": """
        row_id bigint, dataset string, full_visitor_id string, session_id string, visit_id bigint,
        visit_number bigint, visit_start_time bigint, visit_date bigint, channel_grouping string,
        social_engagement_type string, device string, geo_network string, totals string,
        traffic_source string""",
    "papers": """
        pmid bigint, paper_set bigint, pub_date date, article_title string, abstract string,
        author_str string, full_text string, ref_list string""",
    "loan_leads": """
        lead_id string, gender string, dob string, lead_creation_date string, city_code string,
        city_category string, employer_code string, employer_category1 string, employer_category2 int,
        monthly_income double, primary_bank_code string, primary_bank_type string, contacted string,
        lead_source string, source_category string, existing_emi double, loan_amount double,
        loan_period double, interest_rate double, emi double, var1 int, approved int""",
    "machines": """
        machine_identifier string, product_name string, engine_version string, app_version string,
        av_sig_version string, platform string, processor string, os_ver string, os_branch string,
        os_edition string, smart_screen string, form_factor string, chassis_type string, disk_type string,
        activation_channel string, flight_ring string, processor_class string, battery_type string,
        pua_mode string, is_beta int, s_mode int, threshold_opt_in int, is_protected int, is_gamer int,
        av_products_installed int, default_browser_code int, country_code int, language_code int,
        ui_locale_code int, os_build int, os_build_number int, core_count int, ram_mb int,
        resolution_horizontal int, resolution_vertical int, disk_mb double, screen_inches double,
        has_detections int""",
    "labelled_texts": """
        text_id bigint, corpus string, body string, sentiment_label int, author string, toxic int,
        severe_toxic int, obscene int, threat int, insult int, identity_hate int""",
    "lexicon": """
        word string, polarity double, subjectivity double, pos_tag string, word_lists array<string>,
        vector_text string""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, a file or a directory, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read the lines (`line_id`, `raw_line`) of one raw feed from the `source_lines` landing table."""
    return (
        read_table(spark, data_dir, "source_lines")
        .where(F.col("feed") == feed)
        .drop("feed")
    )
