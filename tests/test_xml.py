"""Tests that compare the XML views with an ElementTree reference implementation."""

import datetime
import random
import re
from collections import defaultdict
from decimal import Decimal
from itertools import zip_longest
from xml.etree import ElementTree

import pyarrow.parquet as pq
import pytest

from salesmart.operators import shredding
from salesmart.queries import QUERIES
from salesmart.sources.tables import create_literal_df, get_table_path
from tests.compare import assert_rows_equal


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_rows(data_dir, table, entity_kind=None):
    rows = pq.read_table(get_table_path(data_dir, table)).to_pylist()
    return [
        row for row in rows if entity_kind is None or row["entitykind"] == entity_kind
    ]


def parse_xml(document):
    try:
        return ElementTree.fromstring(document or "")
    except ElementTree.ParseError:
        return None


def root(document, tag):
    element = parse_xml(document)
    return [] if element is None else find_elements([[element]], tag)


def find_elements(elements, path):
    for tag in path.split("/"):
        elements = [
            child
            for element in elements
            for child in element
            if child.tag.rpartition("}")[2] == tag
        ]
    return elements


def extract_texts(elements):
    first_text_nodes = (
        next(filter(None, [element.text, *(child.tail for child in element)]), None)
        for element in elements
    )
    return list(filter(None, first_text_nodes))


def first(elements, path=None, cut=None):
    texts = extract_texts(find_elements(elements, path) if path else elements)
    return texts[0][:cut] if texts else None


def whole(text):
    return int(text) if text and re.fullmatch(r"[+-]?\d{1,9}", text) else None


def number(text):
    return (
        Decimal(text)
        if text and re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", text)
        else None
    )


def day(text):
    try:
        return datetime.datetime.strptime(
            (text or "").removesuffix("Z"), "%Y-%m-%d"
        ).date()
    except ValueError:
        return None


def trim_spaces(text):
    return text and text.strip(" ")


def extract_location(elements, path, cut=None):
    return [
        first(elements, f"{path}/Location/Loc.{part}", cut)
        for part in ("CountryRegion", "State", "City")
    ]


def test_contact_info(spark, data_dir):
    def build_expected_row(person):
        contact_info = root(person["additionalcontactinfo"], "AdditionalContactInfo")
        phone, address, email = (
            find_elements(contact_info, tag)[:1]
            for tag in ("telephoneNumber", "homePostalAddress", "eMail")
        )
        return (
            *(
                person[column]
                for column in (
                    "businessentityid",
                    "firstname",
                    "middlename",
                    "lastname",
                )
            ),
            first(phone, "number"),
            trim_spaces(first(phone, "SpecialInstructions")),
            *(
                first(address, tag)
                for tag in "Street City StateProvince PostalCode CountryRegion".split()
            ),
            first(address, "SpecialInstructions"),
            first(email, "eMailAddress"),
            trim_spaces(first(email, "SpecialInstructions")),
            first(
                find_elements(email, "SpecialInstructions/telephoneNumber")[:1],
                "number",
            ),
            person["rowguid"],
            person["modifieddate"],
        )

    persons = read_rows(data_dir, "business_entities", "person")
    assert_rows_equal(
        QUERIES["person_contact_info"](spark, data_dir),
        map(build_expected_row, persons),
    )


def test_person_demographics(spark, data_dir):
    def build_expected_row(person):
        survey = root(person["demographics"], "IndividualSurvey")
        return (
            person["businessentityid"],
            number(first(survey, "TotalPurchaseYTD")),
            day(first(survey, "DateFirstPurchase")),
            day(first(survey, "BirthDate")),
            first(survey, "MaritalStatus", 1),
            first(survey, "YearlyIncome", 30),
            first(survey, "Gender", 1),
            whole(first(survey, "TotalChildren")),
            whole(first(survey, "NumberChildrenAtHome")),
            first(survey, "Education", 30),
            first(survey, "Occupation", 30),
            {"1": True, "true": True, "0": False, "false": False}.get(
                (first(survey, "HomeOwnerFlag") or "").lower()
            ),
            whole(first(survey, "NumberCarsOwned")),
        )

    persons = [
        row
        for row in read_rows(data_dir, "business_entities", "person")
        if row["demographics"] is not None
    ]
    assert_rows_equal(
        QUERIES["person_demographics"](spark, data_dir),
        map(build_expected_row, persons),
    )


def test_store_demographics(spark, data_dir):
    field_specs = dict(
        AnnualSales=number,
        AnnualRevenue=number,
        BankName=50,
        BusinessType=5,
        YearOpened=whole,
        Specialty=50,
        SquareFeet=whole,
        Brands=30,
        Internet=30,
        NumberEmployees=whole,
    )
    expected = []
    for store in read_rows(data_dir, "business_entities", "store"):
        survey = root(store["demographics"], "StoreSurvey")
        answers_per_field = [
            [
                spec(text) if callable(spec) else text[:spec]
                for text in extract_texts(find_elements(survey, tag))
            ]
            for tag, spec in field_specs.items()
        ]
        for answer_no, answers in enumerate(zip_longest(*answers_per_field), start=1):
            expected.append(
                (store["businessentityid"], answer_no, store["businessname"], *answers)
            )
    assert_rows_equal(QUERIES["store_demographics"](spark, data_dir), expected)


def test_candidate_profiles(spark, data_dir):
    def build_expected_row(candidate):
        resume = root(candidate["resumexml"], "Resume")
        return (
            candidate["jobcandidateid"],
            candidate["businessentityid"],
            *(
                first(resume, f"Name/Name.{part}", 30)
                for part in ("Prefix", "First", "Middle", "Last", "Suffix")
            ),
            first(resume, "Skills"),
            first(resume, "Address/Addr.Type", 30),
            *extract_location(resume, "Address/Addr.Location", 100),
            first(resume, "Address/Addr.PostalCode", 20),
            first(resume, "EMail"),
            first(resume, "WebSite"),
            candidate["modifieddate"],
        )

    assert_rows_equal(
        QUERIES["candidate_profiles"](spark, data_dir),
        map(build_expected_row, read_rows(data_dir, "job_candidates")),
    )


def iter_resume_sections(data_dir, tag):
    for candidate in read_rows(data_dir, "job_candidates"):
        for position, section in enumerate(
            find_elements(root(candidate["resumexml"], "Resume"), tag), start=1
        ):
            yield (candidate["jobcandidateid"], position), [section]


def test_candidate_employment(spark, data_dir):
    expected = [
        (
            *key,
            *(day(first(job, f"Emp.{name}")) for name in ("StartDate", "EndDate")),
            *(first(job, f"Emp.{name}", 100) for name in ("OrgName", "JobTitle")),
            *(
                first(job, f"Emp.{name}")
                for name in ("Responsibility", "FunctionCategory", "IndustryCategory")
            ),
            *extract_location(job, "Emp.Location"),
        )
        for key, job in iter_resume_sections(data_dir, "Employment")
    ]
    assert_rows_equal(QUERIES["candidate_employment"](spark, data_dir), expected)


def test_candidate_education(spark, data_dir):
    expected = [
        (
            *key,
            first(education, "Edu.Level", 50),
            *(
                day(first(education, f"Edu.{name}"))
                for name in ("StartDate", "EndDate")
            ),
            *(
                first(education, f"Edu.{name}", 50)
                for name in ("Degree", "Major", "Minor")
            ),
            *(first(education, f"Edu.{name}", 5) for name in ("GPA", "GPAScale")),
            first(education, "Edu.School", 100),
            *extract_location(education, "Edu.Location", 100),
        )
        for key, education in iter_resume_sections(data_dir, "Education")
    ]
    assert_rows_equal(QUERIES["candidate_education"](spark, data_dir), expected)


def test_product_model_catalog(spark, data_dir):
    short_text_paths = [
        "Manufacturer/ProductURL",
        *(f"Features/Warranty/{tag}" for tag in ("WarrantyPeriod", "Description")),
        *(f"Features/Maintenance/{tag}" for tag in ("NoOfYears", "Description")),
        *(f"Features/{tag}" for tag in ("wheel", "saddle", "pedal")),
    ]

    def build_expected_row(model):
        description = root(model["catalogdescription"], "ProductDescription")
        return (
            model["productmodelid"],
            model["modelname"],
            first(description, "Summary/p"),
            first(description, "Manufacturer/Name"),
            first(description, "Manufacturer/Copyright", 30),
            *(first(description, path, 256) for path in short_text_paths),
            first(description, "Features/BikeFrame"),
            first(description, "Features/crankset", 256),
            *(
                first(description, f"Picture/{tag}", 256)
                for tag in ("Angle", "Size", "ProductPhotoID")
            ),
            *(
                first(description, f"Specifications/{tag}", 256)
                for tag in ("Material", "Color", "ProductLine", "Style")
            ),
            first(description, "Specifications/RiderExperience", 1024),
            model["rowguid"],
            model["modifieddate"],
        )

    models = [
        row
        for row in read_rows(data_dir, "product_models")
        if row["catalogdescription"] is not None
    ]
    assert_rows_equal(
        QUERIES["product_model_catalog"](spark, data_dir),
        map(build_expected_row, models),
    )


def test_product_model_instructions(spark, data_dir):
    expected = [
        (
            model["productmodelid"],
            location_no,
            step_no,
            model["modelname"],
            first(root(model["instructions"], "root")),
            whole(location.get("LocationID")),
            *(
                number(location.get(f"{kind}Hours"))
                for kind in ("Setup", "Machine", "Labor")
            ),
            whole(location.get("LotSize")),
            first([step], cut=1024),
            model["rowguid"],
            model["modifieddate"],
        )
        for model in read_rows(data_dir, "product_models")
        for location_no, location in enumerate(
            find_elements(root(model["instructions"], "root"), "Location"), start=1
        )
        for step_no, step in enumerate(find_elements([location], "step"), start=1)
    ]
    assert_rows_equal(QUERIES["product_model_instructions"](spark, data_dir), expected)


def test_malformed_documents_are_reported_and_quarantined(spark, data_dir):
    xml_columns = [
        ("business_entities", "additionalcontactinfo"),
        ("business_entities", "demographics"),
        ("job_candidates", "resumexml"),
        ("product_models", "catalogdescription"),
        ("product_models", "instructions"),
    ]
    expected = [
        (table, column, next(iter(row.values())), len(row[column]), row[column])
        for table, column in xml_columns
        for row in read_rows(data_dir, table)
        if row[column] is not None and parse_xml(row[column]) is None
    ]
    assert_rows_equal(
        QUERIES["malformed_xml_report"](spark, data_dir), [row[:-1] for row in expected]
    )
    assert_rows_equal(spark.table("warehouse.xml_quarantine"), expected)


def test_revenue_by_customer_profile(spark, data_dir):
    sort_columns = ("revisionnumber", "modifieddate", "subtotal", "customerid")
    headers = sorted(
        read_rows(data_dir, "sales_order_header"),
        key=lambda header: [header[name] for name in sort_columns],
    )
    latest_headers = {header["salesorderid"]: header for header in headers}.values()
    subtotals_by_profile = defaultdict(list)
    for person in read_rows(data_dir, "business_entities", "person"):
        if person["customerid"] is not None and person["storeid"] is None:
            survey = root(person["demographics"], "IndividualSurvey")
            customer_subtotals = [
                header["subtotal"]
                for header in latest_headers
                if header["customerid"] == person["customerid"]
            ]
            subtotals_by_profile[
                first(survey, "YearlyIncome"), first(survey, "Occupation")
            ].append(customer_subtotals)
    expected = [
        (
            *profile,
            len(subtotals),
            sum(map(bool, subtotals)),
            sum(map(len, subtotals)),
            Decimal(sum(map(sum, subtotals))),
        )
        for profile, subtotals in subtotals_by_profile.items()
    ]
    assert_rows_equal(QUERIES["revenue_by_customer_profile"](spark, data_dir), expected)


def generate_random_documents(count):
    """Yield random XML documents with similar tag names and mixed content; about 20% are deliberately corrupted."""
    rng = random.Random(7)
    fragments = [
        "",
        "",
        "x",
        " ",
        "\n\t",
        "&amp;",
        "&#32;",
        "é😀",
        "a > b",
        "<![CDATA[<a> </a>]]>",
        "<![CDATA[ ]]>",
    ]
    fragments += ["<![CDATA[<A/>]]>", "x<!-- <A> -->y"]
    tags = ["a", "a", "b", "n:a", "r", "A", "n:B", "unreadable"]
    prologs = [
        "",
        "",
        "",
        " ",
        '<?xml version="1.0"?>',
        "<!-- c -->",
        "<!DOCTYPE r>",
        "<?xml junk?>",
        "&#32;",
    ]
    epilogs = [*[""] * 6, "\n<!-- c; -->", "&#32;", "<![CDATA[ ]]> <!-- c -->"]

    def generate_element(tag, depth):
        children = [
            generate_element(rng.choice(tags), depth + 1)
            for _ in range(rng.randrange(4 - depth))
        ]
        content = "".join(
            rng.choice(fragments) + child
            for child in [*children, rng.choice(fragments)]
        )
        attributes = ' xmlns:n="urn:n"' + rng.choice(
            ["", ' k="1"', ' k=" > "', ' value="v"', ' VALUE="1"']
        )
        return (
            f"<{tag}{attributes}>{content}</{tag}>"
            if content
            else f"<{tag}{attributes}/>"
        )

    for _ in range(count):
        text = (
            rng.choice(prologs)
            + generate_element(rng.choice([*"rrrrRq", "unreadable"]), 0)
            + rng.choice(epilogs)
        )
        if rng.random() < 0.2:
            text = rng.choice(
                [
                    text[: rng.randrange(len(text))],
                    text + "x",
                    text + "<r/>",
                    "x" + text,
                    text + "</r>",
                ]
            )
        yield text


def test_shredding_matches_elementtree_on_random_documents(spark):
    documents = [
        *generate_random_documents(1200),
        '<!DOCTYPE r [<!ENTITY e "x]"><!ENTITY f "<a>&e;&amp;</a>">]><r>&e;&f;</r>',
        "<r>&undeclared;</r>",
    ]
    df = create_literal_df(spark, enumerate(documents), "id int, document string")
    paths = ["", "a", "a/a", "b/a", "r/r", "a/b/a"]
    items = {f"item_{i}": shredding.Item(path) for i, path in enumerate(paths)}
    expected = [
        (doc_id, *(first(root(text, "r"), path) for path in paths))
        for doc_id, text in enumerate(documents)
    ]
    assert_rows_equal(shredding.shred(df, "document", "r", items), expected)
    assert_rows_equal(
        shredding.filter_malformed_xml(df, "document"),
        [row for row in enumerate(documents) if parse_xml(row[1]) is None],
    )


def test_external_entities_are_not_resolved(spark, tmp_path):
    (tmp_path / "private.txt").write_text("made up for the test")
    document = f'<!DOCTYPE r [<!ENTITY leak SYSTEM "{(tmp_path / "private.txt").as_uri()}">]><r>&leak;</r>'
    df = create_literal_df(spark, [(document,)], "document string")
    assert_rows_equal(
        shredding.shred(df, "document", "r", {"text": shredding.Item("")}), [(None,)]
    )


def test_exponential_entity_expansion_is_rejected(spark):
    entities = "".join(
        '<!ENTITY e{} "{}">'.format(n + 1, f"&e{n};" * 50) for n in range(9)
    )
    df = create_literal_df(
        spark,
        [(f'<!DOCTYPE r [<!ENTITY e0 "ha">{entities}]><r>&e9;</r>',)],
        "document string",
    )
    assert shredding.filter_malformed_xml(df, "document").count() == 1


def test_attribute_names_are_case_sensitive(spark):
    df = create_literal_df(
        spark,
        [('<r Key="right" key="wrong"/>',), ('<r KEY="wrong"/>',)],
        "document string",
    )
    assert_rows_equal(
        shredding.shred(df, "document", "r", {"key": shredding.Item("@Key")}),
        [("right",), (None,)],
    )
