"""Small source tables full of awkward rows. Every name, number and damaged text here is made up for the tests."""

import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesmart.sources.tables import SCHEMAS, get_table_path

UUID = "0A1B2C3D-0000-4000-8000-00000000ABCD"
DEFAULT_TIMESTAMP = "2013-01-01 00:00:00"
PRICE_HEADER = "Date,Open,High,Low,Close,Adj Close,Volume"
SYMBOL_HEADER = "Symbol,Security Name,Listing Exchange,Market Category,ETF,Round Lot Size,Test Issue,Financial Status,Feed Symbol"

# Default values for required columns that a test does not set.
_AUDIT_DEFAULTS = {"rowguid": "g", "modifieddate": DEFAULT_TIMESTAMP}
_COLUMN_DEFAULTS = {
    "sales_order_header": dict(
        revisionnumber=1,
        duedate="2014-01-01",
        status=5,
        onlineorderflag=True,
        customerid=100,
        billtoaddressid=1,
        shiptoaddressid=1,
        shipmethodid=1,
        subtotal=10,
        taxamt=1,
        freight=1,
    ),
    "sales_order_detail": dict(
        salesorderdetailid=1,
        orderqty=1,
        specialofferid=1,
        unitprice=1,
        unitpricediscount=0,
    ),
    "products": dict(
        productname="Thing",
        productnumber="T",
        makeflag=True,
        finishedgoodsflag=True,
        safetystocklevel=1,
        reorderpoint=1,
        standardcost=7,
        listprice=9,
        sellstartdate=DEFAULT_TIMESTAMP,
    ),
    "product_models": dict(modelname="Model"),
    "business_entities": dict(entitykind="person"),
    "addresses": dict(
        addresstypeid=40,
        addressline1="1 Way",
        city="Town",
        stateprovinceid=20,
        postalcode="007",
    ),
    "employees": dict(
        nationalidnumber="0",
        loginid="login",
        jobtitle="Clerk",
        birthdate="1980-01-01",
        maritalstatus="S",
        gender="F",
        hiredate="2010-01-01",
        salariedflag=True,
        vacationhours=0,
        sickleavehours=0,
        currentflag=True,
        salespersonflag=False,
    ),
}


def _cast_value(value, arrow_type):
    if value is None:
        return None
    if pa.types.is_list(arrow_type):
        return [_cast_value(item, arrow_type.value_type) for item in value]
    if pa.types.is_struct(arrow_type):
        return {
            field.name: _cast_value(item, field.type)
            for field, item in zip(arrow_type, value, strict=True)
        }
    if pa.types.is_decimal(arrow_type):
        return Decimal(str(value))
    if pa.types.is_timestamp(arrow_type):
        return datetime.datetime.fromisoformat(str(value))
    return (
        datetime.date.fromisoformat(str(value))
        if pa.types.is_date(arrow_type)
        else value
    )


def make_arrow_table(table_name, rows):
    """Build an Arrow source table from dicts. Dates and decimals may be given as strings, and structs as tuples."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    records = [
        {**_AUDIT_DEFAULTS, **_COLUMN_DEFAULTS.get(table_name, {}), **row}
        for row in rows
    ]
    return pa.Table.from_pylist(
        [
            {f.name: _cast_value(row.get(f.name), f.type) for f in schema}
            for row in records
        ],
        schema,
    )


def make_source_df(spark, table_name, rows):
    """Build a source DataFrame from rows in the format accepted by ``make_arrow_table``."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(data_dir, **rows_by_table):
    """Write all source tables to ``data_dir`` and return its path. Tables are empty unless rows are provided."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            get_table_path(str(data_dir), name),
        )
    return str(data_dir)


def make_landing_rows(folder, *lines, file_name="0.csv"):
    """Build the landing rows for one file. Lines given as tuples are joined with tabs."""
    line_texts = (
        "\t".join(map(str, line)) if isinstance(line, tuple) else line for line in lines
    )
    return [
        dict(folder=folder, file_name=file_name, line_no=n, line_text=t)
        for n, t in enumerate(line_texts, start=1)
    ]


def make_price_bars(symbol, prices, volumes=None, first_day="2024-01-22"):
    """Build one price bar per calendar day for a symbol, starting on ``first_day``."""
    start_date = datetime.date.fromisoformat(first_day)
    return [
        dict(
            symbol=symbol,
            trade_date=start_date + datetime.timedelta(days=i),
            adj_close=price,
            volume=volume,
        )
        for i, (price, volume) in enumerate(
            zip(prices, volumes or [100] * len(prices), strict=True)
        )
    ]


def _daily_prices():
    base_prices = [10.0 + (i * 7 % 11) + i / 3 for i in range(30)]
    return [
        *make_price_bars("WAVE", base_prices),
        *make_price_bars("TWIN", base_prices),
        *make_price_bars("Twin", [3 * price + 1 for price in base_prices]),
        *make_price_bars(
            "ANTI", [60 - price for price in base_prices], [4_000_000_000] * 30
        ),
        *make_price_bars(
            "GAPS",
            [None if i % 9 == 4 else price for i, price in enumerate(base_prices)],
        ),
        *make_price_bars("FLAT", [0.1] * 30, [0] * 30),
        *make_price_bars(
            "NA", [1.0, 2.0, 1.0, 2.0, 0.0, -1.0, 5.0, 5.0], [5, 0, 0, 7, 8, 0, 3, 2]
        ),
        *make_price_bars(
            "B.R$K=/x",
            [9.0, 8.0, 9.5, 9.0, 9.1],
            [0, None, 0, -4, 0],
            first_day="2024-02-27",
        ),
        *make_price_bars(".IDX", [1e-7, 1e21]),
        *make_price_bars("_A +%2F:", [2.0]),
        *make_price_bars("VOID", [None, None], [None, None], first_day="2024-03-30"),
        *make_price_bars("NA", [1.0, 2.5], [5, None]),
        dict(symbol="NA", adj_close=3.0, volume=1),
        dict(symbol="NEVER"),
    ]


def _symbol_directory():
    etf_symbols = [
        "WAVE",
        "TWIN",
        "Twin",
        "ANTI",
        "GAPS",
        "FLAT",
        "VOID",
        "UNPRICED",
        "WAVE",
        None,
    ]
    rows = [
        dict(symbol=symbol, etf="Y", listing_exchange="N", financial_status="D")
        for symbol in etf_symbols
    ]
    rows += [
        dict(symbol=s, etf="N", market_category=" ")
        for s in ("NA", "B.R$K=/x", ".IDX", "_A +%2F:", "NEVER")
    ]
    rows += [
        dict(
            symbol="NA",
            listing_exchange="n",
            financial_status="Unspecified",
            security_name=' A, "B" ',
        ),
        dict(symbol="TEST", test_issue="Y", feed_symbol="FLAT", market_category="Q"),
        dict(symbol="Trailer", test_issue=None, feed_symbol=None),
    ]
    return [
        {
            "listing_no": 1000 - 7 * n,
            "test_issue": "N",
            "feed_symbol": row["symbol"],
            **row,
        }
        for n, row in enumerate(rows)
    ]


def _order_headers():
    base_order = dict(
        salesorderid=1,
        orderdate="2012-06-30 23:59:59",
        salespersonid=1,
        territoryid=10,
        totaldue=12,
    )
    return [
        base_order,
        base_order,
        {
            **base_order,
            "revisionnumber": 2,
            "subtotal": 1000,
            "orderdate": "2012-07-01",
            "shipdate": "2012-06-01",
        },
        {
            **base_order,
            "revisionnumber": 2,
            "subtotal": 1000,
            "orderdate": None,
            "customerid": 101,
        },
        dict(
            salesorderid=2,
            salespersonid=1,
            territoryid=11,
            status=9,
            freight=-1,
            ordercomment="two\nlines 😀",
        ),
        dict(
            salesorderid=3,
            salespersonid=2,
            territoryid=99,
            orderdate="2011-05-31",
            customerid=123456789012,
        ),
        dict(
            salesorderid=4,
            salespersonid=3,
            orderdate="2014-02-01",
            customerid=-5,
            shiptoaddressid=77,
        ),
        dict(
            salesorderid=5,
            salespersonid=4,
            orderdate="2013-08-31",
            modifieddate="2013-10-20 00:30:00",
        ),
        dict(
            salesorderid=6,
            territoryid=20,
            totaldue="999999999999999.9999",
            ordercomment="",
        ),
    ]


def _order_lines():
    base_line = dict(
        salesorderid=1,
        productid=1,
        orderqty=3,
        unitprice="0.0001",
        unitpricediscount="0.5",
    )
    return [
        base_line,
        base_line,
        {**base_line, "orderqty": -2, "productid": None, "unitpricediscount": 0},
        dict(
            salesorderid=2,
            productid=1,
            unitprice="0.0001",
            unitpricediscount="0.5001",
            modifieddate="2012-12-02",
        ),
        dict(
            salesorderid=2,
            salesorderdetailid=2,
            productid=404,
            orderqty=0,
            modifieddate="2012-12-01 23:59:59",
        ),
        dict(
            salesorderid=5,
            productid=2,
            orderqty=32767,
            unitprice="99999999999.9999",
            modifieddate="2013-09-20 00:30",
        ),
        dict(
            salesorderid=5,
            salesorderdetailid=2,
            productid=1,
            unitprice=-1,
            modifieddate="2013-10-20 00:30:01",
        ),
        dict(
            salesorderid=77,
            productid=3,
            unitpricediscount="-0.1",
            unitprice=0,
            modifieddate="2011-06-30 23:00",
        ),
    ]


def _products():
    cost_history = [
        ("2012-01-01", "2013-01-01", 2),
        ("2013-01-01 12:00", "2013-01-01 13:00", 3),
        ("2013-01-01 12:00", "2013-02-01", 4),
        ("2013-09-01", None, None),
        (None, None, 5),
        None,
    ]
    return [
        dict(
            productid=1,
            productsubcategoryid=60,
            productmodelid=1,
            costhistory=cost_history,
            productline="s ",
        ),
        dict(
            productid=2,
            productsubcategoryid=61,
            productmodelid=1,
            costhistory=[("2011-01-01", None, 1)],
            weight=0,
        ),
        dict(
            productid=3,
            productsubcategoryid=10,
            productmodelid=9,
            costhistory=[],
            productname="😀" * 50,
        ),
        dict(
            productid=4,
            productname="x" * 51,
            productline=" S",
            sellenddate="2012-01-01",
            productmodelid=2,
        ),
        dict(productid=5, finishedgoodsflag=False, safetystocklevel=0, listprice=-1),
    ]


def _product_models():
    catalog_xml = (
        '<?xml version="1.0"?>\n<p:ProductDescription xmlns:p="urn:p" xmlns="urn:d"><p:Summary><p/><p>Light <b>and</b>'
        " fast</p></p:Summary><Picture><Angle>front</Angle></Picture><Picture><Angle>rear</Angle><Size> </Size>"
        f"</Picture><Manufacturer><Name><![CDATA[A & B]]> Ltd</Name><Copyright>{'😀' * 31}</Copyright></Manufacturer>"
        "</p:ProductDescription>\n"
    )
    steps_xml = (
        '<root>\n <Location LocationID="x" SetupHours=".25" LotSize=""/>Later<Location LocationID="2" LaborHours="1e3">'
        f"<step/><step> Cut <tool>saw</tool> twice</step><step>{'y' * 1025}</step></Location></root>"
    )
    descriptions = [
        ("en  ", "One"),
        ("en", "Two"),
        ("    ", "Blank"),
        (None, "第一"),
        (None, None),
        None,
    ]
    return [
        dict(
            productmodelid=1,
            catalogdescription=catalog_xml,
            instructions=steps_xml,
            descriptions=descriptions,
        ),
        dict(
            productmodelid=2,
            catalogdescription=catalog_xml[:-9],
            instructions=steps_xml + "<root/>",
            descriptions=[],
        ),
        dict(
            productmodelid=3,
            catalogdescription="",
            instructions="<other><Location><step>x</step></Location></other>",
        ),
    ]


def _business_entities():
    contact_xml = (
        "<AdditionalContactInfo><telephoneNumber><SpecialInstructions> After 5 </SpecialInstructions></telephoneNumber>"
        "<telephoneNumber><number>555-0100</number></telephoneNumber><eMail><eMailAddress>a@b.example</eMailAddress>"
        "<SpecialInstructions> Or <telephoneNumber><number>555-0101</number></telephoneNumber> at noon"
        "</SpecialInstructions></eMail></AdditionalContactInfo>"
    )
    person_survey_xml = (
        '<IndividualSurvey xmlns="urn:s"><TotalPurchaseYTD>-.5</TotalPurchaseYTD><BirthDate>1970-02-30</BirthDate>'
        "<DateFirstPurchase>2012-01-02Z</DateFirstPurchase><YearlyIncome/><YearlyIncome>&lt; 10</YearlyIncome>"
        f"<TotalChildren>two</TotalChildren><HomeOwnerFlag>TRUE</HomeOwnerFlag><Occupation>{'o' * 31}</Occupation>"
        "<NumberCarsOwned>99999999999</NumberCarsOwned><Gender>Female</Gender></IndividualSurvey>"
    )
    store_survey_xml = (
        "<StoreSurvey><AnnualSales>n/a</AnnualSales><AnnualSales/><AnnualSales>5</AnnualSales><Brands>2</Brands>"
        "</StoreSurvey>"
    )
    phones = [("555-0102", "C"), ("555-0102", "C"), ("5" * 26, "c"), None]
    names = dict(firstname="Ann", lastname=" Lée")
    return [
        dict(
            businessentityid=1,
            **names,
            phones=phones,
            emails=["a@b.example", None],
            additionalcontactinfo=contact_xml,
        ),
        dict(
            businessentityid=2,
            **names,
            middlename="",
            phones=[],
            customerid=100,
            demographics=person_survey_xml,
        ),
        dict(
            businessentityid=3,
            firstname="Bo",
            persontype="em ",
            customerid=100,
            demographics=person_survey_xml + "x",
        ),
        dict(
            businessentityid=5,
            **names,
            customerid=101,
            storeid=4,
            contactofid=4,
            contacttypeid=50,
            emails=[],
        ),
        dict(
            businessentityid=6,
            **names,
            customerid=102,
            contactofid=8,
            contacttypeid=50,
            phones=phones,
        ),
        dict(
            businessentityid=7,
            contactofid=404,
            contacttypeid=10,
            persontype="ZZ",
            additionalcontactinfo="plain",
        ),
        dict(
            businessentityid=4,
            entitykind="store",
            businessname="Shop",
            demographics=store_survey_xml,
        ),
        dict(
            businessentityid=8,
            entitykind="vendor",
            businessname="v" * 51,
            creditrating=6,
        ),
        dict(businessentityid=9, entitykind="Store", demographics="<StoreSurvey/>"),
    ]


def _addresses():
    rows = [
        dict(addressid=1, businessentityid=entity_id) for entity_id in (1, 2, 4, 8, 404)
    ]
    rows += [
        dict(addressid=1, businessentityid=entity_id, addresstypeid=10)
        for entity_id in (1, 2, 4)
    ]
    return rows + [
        dict(addressid=state_id, businessentityid=3, stateprovinceid=state_id)
        for state_id in (21, 10)
    ]


def _employees():
    dept_history = [
        ("D1", "S1", "2013-11-30", "2014-01-31"),
        ("D1", "S1", "2013-12-15", "2013-12-20"),
        ("D1", "S9", "2014-01-01", "2014-03-30"),
        ("D2", "S1", "2014-06-30", None),
        ("D2", "S1", "2014-06-30", None),
        ("D2", "S1", "2014-03-01", "2014-01-01"),
        ("D9", "S1", "2014-01-01", None),
        ("D1", "S1", None, None),
        ("D1", "S1", "2014-07-01", None),
        None,
    ]
    quota_history = [
        ("2012-07-01", 500),
        ("2012-07-01", None),
        ("2012-01-01", 0),
        ("2013-01-01", None),
        (None, -1),
        None,
    ]
    salesperson = dict(salespersonflag=True, territoryid=10)
    return [
        dict(
            businessentityid=1,
            **salesperson,
            departmenthistory=dept_history,
            quotahistory=quota_history,
            gender="m ",
        ),
        dict(
            businessentityid=2,
            **salesperson,
            org="",
            departmenthistory=dept_history[:1],
            birthdate="1996-07-01",
        ),
        dict(
            businessentityid=3,
            **salesperson,
            org="5b40",
            quotahistory=[],
            birthdate="1996-07-02",
            salesquota=0,
        ),
        dict(
            businessentityid=4,
            **salesperson,
            org="5B40",
            hiredate="2014-07-02",
            vacationhours=-41,
        ),
        dict(
            businessentityid=5,
            salespersonflag=True,
            org="5B56",
            hiredate="2014-07-03",
            bonus=-1,
        ),
        *(
            dict(businessentityid=10 + n, org=org, maritalstatus="X")
            for n, org in enumerate(
                [
                    "5B56B0",
                    "50",
                    "52C0",
                    "C110",
                    "E00440",
                    "F0",
                    "80",
                    "00",
                    "5",
                    "5G",
                    "E8",
                ]
            )
        ),
    ]


def _job_candidates():
    resume_xml = (
        "<Resume><Name><Name.First>Ann</Name.First></Name><Address><Addr.Type/></Address><Address><Addr.Type>Home"
        "</Addr.Type><Addr.Location><Location><Loc.City>Tówn</Loc.City></Location></Addr.Location></Address>"
        "<Employment/><Education><Edu.GPA>3.14159</Edu.GPA><Edu.StartDate>2001</Edu.StartDate></Education>"
        "<Employment><Emp.EndDate>2004-03-02Z</Emp.EndDate><Emp.OrgName>A &#38; B</Emp.OrgName></Employment>"
        f"<Skills>one\n{'z' * 70_000}</Skills></Resume>"
    )
    resume_with_prolog = (
        "<!DOCTYPE Resume><!-- none --><Resume><EMail>e</EMail></Resume>"
    )
    documents = [resume_xml, None, resume_xml[:-1], "<Resume/>", resume_with_prolog]
    return [
        dict(jobcandidateid=n, resumexml=document)
        for n, document in enumerate(documents)
    ]


def _code_lists():
    entries = [
        (10, "SalesTerritory", "T1", "North", "Up", None, "AA"),
        (11, "SalesTerritory", "T2", "North", "Up", None, "AA"),
        (20, "StateProvince", "S  ", "State", None, 404, "AA"),
        (21, "StateProvince", "X", "Lost", None, 10, "aa"),
        (30, "CountryRegion", "AA", "Country", None, None, None),
        (40, "AddressType", "A", "Home", None, None, None),
        (50, "ContactType", "C", "Owner", None, None, None),
        (60, "ProductSubcategory", "P1", "Parts", None, 70, None),
        (61, "ProductSubcategory", "P2", "Parts", None, 60, None),
        (70, "ProductCategory", "P1", "Goods", None, None, None),
        (80, "Department", "D1", "Works", "Making", None, None),
        (81, "Department", "D2", "Works", None, None, None),
        (90, "Shift", "S1", "Day", None, None, None),
        (95, "PhoneNumberType", "C", "Cell", None, None, None),
    ]
    columns = (
        "entry_id",
        "list_name",
        "entry_code",
        "entry_name",
        "group_name",
        "parent_id",
        "countryregioncode",
    )
    return [dict(zip(columns, entry, strict=True)) for entry in entries]


def _market_lines():
    prices = [
        "2024-01-23,1,2,.5,1.5,1e-2,3000000000\r",
        "",
        "\r",
        "2024-01-23,n/a,NaN,Infinity,1e999,,100.0",
        "2024-02-30,1,1,1,1,1,1,surplus",
        "2024-04-01,1d",
        '2024-04-02,"1,2",3',
        PRICE_HEADER,
    ]
    metadata = [
        'NA,"A, ""B""",N, ,Y,100.0,N,,NA\r',
        "",
        "NA,Short",
        "B.R$K= x,,n,,N,1,N,D,B,surplus",
    ]
    directory = [
        "WAVE|W|N||Y|1|N|D|WAVE",
        'NA|"N|Q||N|1|N||NA\r',
        "NEW|a|A||N|1|N|D|NEW",
        "NEW|b|P||N|1|N",
        "TWIN|t|N||Y|1|Y|D|TWIN",
        "|x|N||Y|1|N|D|",
        "Written 2024-03-28||||",
    ]
    definitions = [
        '{"Financial_Status": {"D": "Late \\u00e9\\n",',
        '"Q": null},\r',
        '"Listing_Exchange": {"N": "Big"}}',
    ]
    return [
        *make_landing_rows("hist", PRICE_HEADER, *prices, file_name="NA.csv"),
        *make_landing_rows(
            "hist", PRICE_HEADER, prices[0], prices[0], file_name="B.R$K= x.csv"
        ),
        *make_landing_rows("hist", PRICE_HEADER, file_name="EMPTY.csv"),
        *make_landing_rows("meta", SYMBOL_HEADER, *metadata),
        *make_landing_rows("meta", SYMBOL_HEADER, metadata[0], file_name="1.csv"),
        *make_landing_rows(
            "directory", SYMBOL_HEADER.replace(",", "|"), *directory, file_name="b.txt"
        ),
        *make_landing_rows(
            "directory",
            SYMBOL_HEADER.replace(",", "|"),
            *[""] * 9,
            "NEW|c|Z||N|1|N|D|NEW",
            file_name="a.txt",
        ),
        *make_landing_rows("definitions", *definitions, file_name="definitions.json"),
    ]


def _extract_lines():
    def make_address(
        address_id=1,
        line="1 Wäy",
        city="Town",
        uuid=UUID,
        modified_at=DEFAULT_TIMESTAMP,
    ):
        return address_id, line, "", city, 20, "007", "", uuid, modified_at

    def make_bom_row(assembly_id, component_id, quantity="2", end_date="", level=1):
        return (
            1,
            assembly_id,
            component_id,
            DEFAULT_TIMESTAMP,
            end_date,
            "EA ",
            level,
            quantity,
            DEFAULT_TIMESTAMP,
        )

    def make_document(node, title="T", status=1, flag=0):
        return (
            node,
            "",
            title,
            1,
            flag,
            "f",
            "",
            "1    ",
            0,
            status,
            "",
            "",
            UUID,
            DEFAULT_TIMESTAMP,
        )

    def make_order(
        order_id=1,
        status="1",
        vendor_id=8,
        order_date=DEFAULT_TIMESTAMP,
        ship_date="",
        subtotal="1.5",
        total_due="",
        modified_at=DEFAULT_TIMESTAMP,
    ):
        return (
            order_id,
            0,
            status,
            1,
            vendor_id,
            1,
            order_date,
            ship_date,
            subtotal,
            ".25",
            "0",
            total_due,
            modified_at,
        )

    def make_order_line(
        order_id=1,
        line_id=1,
        received_qty="4",
        line_total="6.00000",
        modified_at=DEFAULT_TIMESTAMP,
    ):
        return (
            order_id,
            line_id,
            DEFAULT_TIMESTAMP,
            4,
            1,
            "1.5",
            line_total,
            received_qty,
            "1.00",
            "3",
            modified_at,
        )

    def make_transaction(
        txn_id, txn_type, quantity, txn_date="2013-01-31", modified_at=DEFAULT_TIMESTAMP
    ):
        return (
            txn_id,
            1,
            1,
            0,
            f"{txn_date} 23:59:59",
            txn_type,
            quantity,
            "1",
            modified_at,
        )

    def make_review(review_id, comments, rating=5):
        return review_id, 1, "Ann", DEFAULT_TIMESTAMP, "a@b.example", rating, comments

    addresses = [
        make_address(
            uuid=f"{{{UUID}}}", modified_at=f"{DEFAULT_TIMESTAMP}.123456789\r"
        ),
        make_address("01", line=" ő😀 ", city="😀" * 30),
        make_address(city="x" * 31),
        make_address(line="", modified_at="soon"),
        make_address(uuid=f"{{{UUID}"),
        make_address(modified_at="2013-02-29 00:00:00"),
        make_address(modified_at="2013-01-01"),
        make_address(" 1"),
        make_address("9" * 19),
        make_address()[:-1],
        "",
        " ",
    ]
    bom_rows = [
        make_bom_row("", 1, "1", level=0),
        make_bom_row("", 5, "1.00", level=0),
        make_bom_row("", 9, level=0),
        make_bom_row(1, 1),
        make_bom_row(1, 9, ".5"),
    ]
    bom_rows += [
        make_bom_row(1, 2),
        make_bom_row(1, 2, "3"),
        make_bom_row(1, 3),
        make_bom_row(2, 3),
        make_bom_row(3, 4),
        make_bom_row(1, 8, end_date="2014-01-01 00:00:00"),
    ]
    bom_rows += [
        make_bom_row(5, 6),
        make_bom_row(6, 5),
        make_bom_row(6, 4),
        make_bom_row(1, 7, end_date=DEFAULT_TIMESTAMP),
        make_bom_row(1, 7, "1.001"),
    ]
    orders = [
        make_order(total_due="1.75"),
        make_order(vendor_id=9, modified_at="2014-01-01 00:00:00"),
        make_order(2, status="", order_date="", modified_at=""),
    ]
    orders += [
        make_order(3, order_date="", ship_date=DEFAULT_TIMESTAMP),
        make_order(4, subtotal="x"),
        make_order(5, status=0),
        make_order(6, total_due="2"),
    ]
    return [
        *make_landing_rows("Address", *addresses),
        *make_landing_rows("BillOfMaterials", *bom_rows),
        *make_landing_rows(
            "Document",
            *map(make_document, ["", "5B40", "50", "52C0", "5"]),
            make_document("5b40", "A", flag=1),
        ),
        *make_landing_rows(
            "Document",
            make_document("58", status=4),
            make_document("58", flag="true"),
            file_name="1.csv",
        ),
        *make_landing_rows(
            "ProductDocument",
            (1, "5b40", DEFAULT_TIMESTAMP),
            (1, "5B40", "2014-01-01 00:00:00"),
            (2, "68", DEFAULT_TIMESTAMP),
            (3, "", DEFAULT_TIMESTAMP),
        ),
        *make_landing_rows("PurchaseOrderHeader", *orders),
        *make_landing_rows(
            "PurchaseOrderDetail",
            make_order_line(),
            make_order_line(received_qty="5"),
            make_order_line(1, 2, line_total=""),
            make_order_line(6, received_qty="0"),
            make_order_line(404),
        ),
        *make_landing_rows(
            "TransactionHistory",
            make_transaction(1, "w", 5),
            make_transaction(2, "S", 9, "2013-03-01"),
            make_transaction(3, "X", 1),
        ),
        *make_landing_rows(
            "TransactionHistoryArchive",
            make_transaction(1, "P", 7, modified_at="2014-01-01 00:00:00"),
            make_transaction(4, "p", 2),
        ),
        *make_landing_rows(
            "ProductReview",
            "stray",
            make_review(1, "one\r"),
            "",
            (" three ", DEFAULT_TIMESTAMP),
            "",
            (*make_review(2, ""), DEFAULT_TIMESTAMP),
            (*make_review(3, "bad", rating=6), DEFAULT_TIMESTAMP),
            make_review(4, "cut off"),
        ),
        *make_landing_rows(
            "ProductReview",
            ("not a continuation", DEFAULT_TIMESTAMP),
            file_name="1.csv",
        ),
    ]


def _pay_history():
    rate_changes = [
        ("2013-01-01", 10, 1),
        ("2014-07-01 23:59:59", 20, 1),
        ("2014-07-01 23:59:59", 20, 2),
    ]
    rate_changes += [
        ("2014-07-01 23:59:59", 201, 1),
        ("2014-07-02", 30, 1),
        ("2014-01-01", 40, 3),
    ]
    return [
        dict(
            businessentityid=employee["businessentityid"],
            ratechangedate=change_date,
            rate=rate,
            payfrequency=frequency,
        )
        for offset, employee in enumerate(_employees())
        for change_date, rate, frequency in rate_changes[offset:]
    ]


def write_edge_case_tables(data_dir):
    """Write all edge-case tables to ``data_dir`` and return its path."""
    return write_tables(
        data_dir,
        daily_prices=_daily_prices(),
        symbol_directory=_symbol_directory(),
        sales_order_header=_order_headers(),
        sales_order_detail=_order_lines(),
        products=_products(),
        product_models=_product_models(),
        business_entities=_business_entities(),
        addresses=_addresses(),
        employees=_employees(),
        job_candidates=_job_candidates(),
        code_lists=_code_lists(),
        landing_lines=_market_lines() + _extract_lines(),
        employee_pay_history=_pay_history(),
    )
