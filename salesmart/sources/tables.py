"""Schemas and readers for the source tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "daily_prices": """
        symbol string, trade_date date, open_price double, high_price double, low_price double,
        close_price double, adj_close double, volume bigint""",
    "symbol_directory": """
        listing_no bigint, symbol string, security_name string, listing_exchange string, market_category string,
        etf string, round_lot_size string, test_issue string, financial_status string, feed_symbol string""",
    "sales_order_header": """
        salesorderid bigint, revisionnumber smallint, orderdate timestamp_ntz, duedate timestamp_ntz,
        shipdate timestamp_ntz, status smallint, onlineorderflag boolean, purchaseordernumber string,
        accountnumber string, customerid bigint, salespersonid bigint, territoryid bigint, billtoaddressid bigint,
        shiptoaddressid bigint, shipmethodid bigint, creditcardid bigint, creditcardapprovalcode string,
        currencyrateid bigint, subtotal decimal(19,4), taxamt decimal(19,4), freight decimal(19,4),
        totaldue decimal(19,4), ordercomment string, rowguid string, modifieddate timestamp_ntz""",
    "sales_order_detail": """
        salesorderid bigint, salesorderdetailid bigint, carriertrackingnumber string, orderqty smallint,
        productid bigint, specialofferid bigint, unitprice decimal(19,4), unitpricediscount decimal(19,4),
        rowguid string, modifieddate timestamp_ntz""",
    "products": """
        productid bigint, productname string, productnumber string, makeflag boolean, finishedgoodsflag boolean,
        color string, safetystocklevel smallint, reorderpoint smallint, standardcost decimal(19,4),
        listprice decimal(19,4), weight decimal(8,2), productline string, productsubcategoryid bigint,
        productmodelid bigint, sellstartdate timestamp_ntz, sellenddate timestamp_ntz,
        costhistory array<struct<startdate timestamp_ntz, enddate timestamp_ntz, standardcost decimal(19,4)>>,
        rowguid string, modifieddate timestamp_ntz""",
    "product_models": """
        productmodelid bigint, modelname string, catalogdescription string, instructions string,
        descriptions array<struct<cultureid string, description string>>, rowguid string,
        modifieddate timestamp_ntz""",
    "business_entities": """
        businessentityid bigint, entitykind string, persontype string, title string, firstname string,
        middlename string, lastname string, suffix string, emailpromotion int,
        phones array<struct<phonenumber string, typecode string>>, emails array<string>,
        additionalcontactinfo string, demographics string, customerid bigint, storeid bigint, contactofid bigint,
        contacttypeid bigint, businessname string, creditrating smallint, rowguid string,
        modifieddate timestamp_ntz""",
    "addresses": """
        addressid bigint, businessentityid bigint, addresstypeid bigint, addressline1 string, addressline2 string,
        city string, stateprovinceid bigint, postalcode string, modifieddate timestamp_ntz""",
    "employees": """
        businessentityid bigint, nationalidnumber string, loginid string, org string, jobtitle string,
        birthdate date, maritalstatus string, gender string, hiredate date, salariedflag boolean,
        vacationhours smallint, sickleavehours smallint, currentflag boolean,
        departmenthistory array<struct<departmentcode string, shiftcode string, startdate date, enddate date>>,
        salespersonflag boolean, territoryid bigint, salesquota decimal(19,4), bonus decimal(19,4),
        commissionpct decimal(19,4), salesytd decimal(19,4), saleslastyear decimal(19,4),
        quotahistory array<struct<quotadate timestamp_ntz, salesquota decimal(19,4)>>, rowguid string,
        modifieddate timestamp_ntz""",
    "job_candidates": "jobcandidateid bigint, businessentityid bigint, resumexml string, modifieddate timestamp_ntz",
    "code_lists": """
        entry_id bigint, list_name string, entry_code string, entry_name string, group_name string,
        parent_id bigint, countryregioncode string, isonlystateprovinceflag boolean""",
    "landing_lines": "folder string, file_name string, line_no bigint, line_text string",
    "warehouse_lines": "folder string, file_name string, line_no bigint, line_text string",
    "employee_pay_history": """
        businessentityid bigint, ratechangedate timestamp_ntz, rate decimal(19,4), payfrequency smallint,
        modifieddate timestamp_ntz""",
    "currency_rates": """
        currencyrateid bigint, currencyratedate timestamp_ntz, fromcurrencycode string, tocurrencycode string,
        averagerate decimal(19,4), endofdayrate decimal(19,4), modifieddate timestamp_ntz""",
}

# Maximum input size per micro-batch. Also limits how much data a skewed key can send to one task.
MAX_BATCH_BYTES = 8 * 2**30


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a source table, which may be a Parquet file or a folder of Parquet files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Read a source table as a stream that picks up files as they are added."""
    # The streaming file source only accepts a single file through a glob, which also matches a folder.
    glob_pattern = get_table_path(data_dir, f"{{{name}}}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(glob_pattern)
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame whose rows are embedded in the query plan, so no Python worker is needed."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
