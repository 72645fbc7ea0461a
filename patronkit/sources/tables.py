"""Input tables and their declared schemas. Each is stored at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "accounts": """
        account_id bigint, account_number string, source_id int, primary_customer_id bigint,
        joint_customer_id bigint, product_id int, product_name string, product_family string,
        is_consumer int, store string, associate_id string, open_date date, closed_date date,
        last_received_date date, promotion_id int, promotion_code string,
        monthly array<struct<month_date: date, avg_balance: decimal(18, 2), reporting_group: int>>
    """,
    "bank_customers": """
        customer_id bigint, customer_number bigint, customer_name string, birth_date date,
        since_date date, referral_code string,
        services array<struct<service_name: string, created_at: string>>,
        households array<struct<snapshot_date: date, household_number: bigint>>
    """,
    "household_snapshots": """
        household_id bigint, snapshot_date date, business_line string, household_type string,
        has_checking int, is_new int, primary_customer_number bigint
    """,
    "account_xref": """
        account_key bigint, account_number bigint, open_date date, product_code string,
        product_desc string, open_code string, customer_number bigint, customer_key bigint,
        customer_id bigint, household_number bigint, household_id bigint, relationship string,
        primary_code string, snapshot_date date
    """,
    "account_transactions": "account_id bigint, posting_date date, deposit_amount decimal(18, 2)",
    "xref_workbooks": "file_path string, file_bytes binary",
    "raw_messages": "arrival_id bigint, received_at timestamp_ntz, payload string",
    "messages": """
        message_id bigint, epoch_seconds double, user_location string, username string,
        tweet string
    """,
    "lexicon": """
        word string, polarity decimal(4, 3), lemma string, is_stopword boolean, is_negator boolean
    """,
    "reviews": """
        row_id bigint, clothing_id bigint, age int, title string, review_text string, rating int,
        recommended int, positive_feedback_count int, division string, department string,
        class_name string
    """,
    "loyalty_customers": """
        row_id bigint, purch_amt double, gender string, card_on_file string, age double,
        days_since_last_purch double, loyalty boolean
    """,
    "measurements": """
        row_id bigint, person_id bigint, measured_on date, site_no int, sex int, age_months int,
        weight int, stature int, chest_circumference int, waist_circumference int,
        hip_circumference int, head_circumference int, shoulder_breadth int, sitting_height int,
        arm_length int, foot_length int, knee_height int, neck_circumference int,
        wrist_circumference int, hand_length int
    """,
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path, which may be a single file or a folder of files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
