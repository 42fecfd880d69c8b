"""Views that shred the warehouse's XML columns into typed rows.

Each field mapping defines an output column, its source XML path, and its type or maximum length.
"""

from pyspark.sql import DataFrame

from salesmart.operators import shredding
from salesmart.operators.quality import prepend_literal_columns, union_by_name
from salesmart.operators.shredding import BOOLEAN, DATE, INTEGER, Item, decimal
from salesmart.warehouse.model import Warehouse

_MONEY_TYPE = decimal(19, 4)
_HOURS_TYPE = decimal(9, 4)
_AUDIT_COLUMNS = ("rowguid", "modifieddate")

CONTACT_INFO_FIELDS = {
    "telephonenumber": Item("telephoneNumber[1]/number"),
    "telephonespecialinstructions": Item(
        "telephoneNumber[1]/SpecialInstructions", shredding.TRIMMED
    ),
    "street": Item("homePostalAddress[1]/Street"),
    "city": Item("homePostalAddress[1]/City"),
    "stateprovince": Item("homePostalAddress[1]/StateProvince"),
    "postalcode": Item("homePostalAddress[1]/PostalCode"),
    "countryregion": Item("homePostalAddress[1]/CountryRegion"),
    "homeaddressspecialinstructions": Item("homePostalAddress[1]/SpecialInstructions"),
    "emailaddress": Item("eMail[1]/eMailAddress"),
    "emailspecialinstructions": Item("eMail[1]/SpecialInstructions", shredding.TRIMMED),
    "emailtelephonenumber": Item(
        "eMail[1]/SpecialInstructions/telephoneNumber[1]/number"
    ),
}

INDIVIDUAL_SURVEY_FIELDS = {
    "totalpurchaseytd": Item("TotalPurchaseYTD", _MONEY_TYPE),
    "datefirstpurchase": Item("DateFirstPurchase", DATE),
    "birthdate": Item("BirthDate", DATE),
    "maritalstatus": Item("MaritalStatus", cut=1),
    "yearlyincome": Item("YearlyIncome", cut=30),
    "gender": Item("Gender", cut=1),
    "totalchildren": Item("TotalChildren", INTEGER),
    "numberchildrenathome": Item("NumberChildrenAtHome", INTEGER),
    "education": Item("Education", cut=30),
    "occupation": Item("Occupation", cut=30),
    "homeownerflag": Item("HomeOwnerFlag", BOOLEAN),
    "numbercarsowned": Item("NumberCarsOwned", INTEGER),
}

STORE_SURVEY_FIELDS = {
    "annualsales": Item("AnnualSales", _MONEY_TYPE),
    "annualrevenue": Item("AnnualRevenue", _MONEY_TYPE),
    "bankname": Item("BankName", cut=50),
    "businesstype": Item("BusinessType", cut=5),
    "yearopened": Item("YearOpened", INTEGER),
    "specialty": Item("Specialty", cut=50),
    "squarefeet": Item("SquareFeet", INTEGER),
    "brands": Item("Brands", cut=30),
    "internet": Item("Internet", cut=30),
    "numberemployees": Item("NumberEmployees", INTEGER),
}


def _build_location_fields(
    location_path: str, prefix: str = "", cut: int | None = None
) -> dict[str, Item]:
    parts = ("CountryRegion", "State", "City")
    return {
        f"{prefix}{part.lower()}": Item(f"{location_path}/Location/Loc.{part}", cut=cut)
        for part in parts
    }


RESUME_FIELDS = {
    "name_prefix": Item("Name/Name.Prefix", cut=30),
    "name_first": Item("Name/Name.First", cut=30),
    "name_middle": Item("Name/Name.Middle", cut=30),
    "name_last": Item("Name/Name.Last", cut=30),
    "name_suffix": Item("Name/Name.Suffix", cut=30),
    "skills": Item("Skills"),
    "addr_type": Item("Address/Addr.Type", cut=30),
    **_build_location_fields("Address/Addr.Location", "addr_", cut=100),
    "addr_postalcode": Item("Address/Addr.PostalCode", cut=20),
    "email": Item("EMail"),
    "website": Item("WebSite"),
}

EMPLOYMENT_FIELDS = {
    "startdate": Item("Emp.StartDate", DATE),
    "enddate": Item("Emp.EndDate", DATE),
    "orgname": Item("Emp.OrgName", cut=100),
    "jobtitle": Item("Emp.JobTitle", cut=100),
    "responsibility": Item("Emp.Responsibility"),
    "functioncategory": Item("Emp.FunctionCategory"),
    "industrycategory": Item("Emp.IndustryCategory"),
    **_build_location_fields("Emp.Location"),
}

EDUCATION_FIELDS = {
    "level": Item("Edu.Level", cut=50),
    "startdate": Item("Edu.StartDate", DATE),
    "enddate": Item("Edu.EndDate", DATE),
    "degree": Item("Edu.Degree", cut=50),
    "major": Item("Edu.Major", cut=50),
    "minor": Item("Edu.Minor", cut=50),
    "gpa": Item("Edu.GPA", cut=5),
    "gpascale": Item("Edu.GPAScale", cut=5),
    "school": Item("Edu.School", cut=100),
    **_build_location_fields("Edu.Location", cut=100),
}

CATALOG_FIELDS = {
    "summary": Item("Summary/p"),
    "manufacturer": Item("Manufacturer/Name"),
    "copyright": Item("Manufacturer/Copyright", cut=30),
    "producturl": Item("Manufacturer/ProductURL", cut=256),
    "warrantyperiod": Item("Features/Warranty/WarrantyPeriod", cut=256),
    "warrantydescription": Item("Features/Warranty/Description", cut=256),
    "noofyears": Item("Features/Maintenance/NoOfYears", cut=256),
    "maintenancedescription": Item("Features/Maintenance/Description", cut=256),
    "wheel": Item("Features/wheel", cut=256),
    "saddle": Item("Features/saddle", cut=256),
    "pedal": Item("Features/pedal", cut=256),
    "bikeframe": Item("Features/BikeFrame"),
    "crankset": Item("Features/crankset", cut=256),
    "pictureangle": Item("Picture/Angle", cut=256),
    "picturesize": Item("Picture/Size", cut=256),
    "productphotoid": Item("Picture/ProductPhotoID", cut=256),
    "material": Item("Specifications/Material", cut=256),
    "color": Item("Specifications/Color", cut=256),
    "productline": Item("Specifications/ProductLine", cut=256),
    "style": Item("Specifications/Style", cut=256),
    "riderexperience": Item("Specifications/RiderExperience", cut=1024),
}

WORK_LOCATION_FIELDS = {
    "locationid": Item("@LocationID", INTEGER),
    "setuphours": Item("@SetupHours", _HOURS_TYPE),
    "machinehours": Item("@MachineHours", _HOURS_TYPE),
    "laborhours": Item("@LaborHours", _HOURS_TYPE),
    "lotsize": Item("@LotSize", INTEGER),
}

# The XML columns of each source table.
XML_COLUMNS = {
    "business_entities": ("additionalcontactinfo", "demographics"),
    "job_candidates": ("resumexml",),
    "product_models": ("catalogdescription", "instructions"),
}


def person_contact_info(warehouse: Warehouse) -> DataFrame:
    """Return every person with the first additional phone, home address and email in their contact XML."""
    people = shredding.shred(
        warehouse.persons(),
        "additionalcontactinfo",
        "AdditionalContactInfo",
        CONTACT_INFO_FIELDS,
    )
    return people.select(
        "businessentityid",
        "firstname",
        "middlename",
        "lastname",
        *CONTACT_INFO_FIELDS,
        *_AUDIT_COLUMNS,
    )


def person_demographics(warehouse: Warehouse) -> DataFrame:
    """Return survey answers as typed columns for every person who has a survey."""
    surveys = (
        warehouse.persons()
        .filter("demographics IS NOT NULL")
        .select("businessentityid", "demographics")
    )
    return shredding.shred(
        surveys, "demographics", "IndividualSurvey", INDIVIDUAL_SURVEY_FIELDS
    )


def store_demographics(warehouse: Warehouse) -> DataFrame:
    """Return each store's survey answers as typed columns. A question answered twice produces a second row."""
    answers = shredding.shred_by_position(
        warehouse.stores(),
        "demographics",
        "StoreSurvey",
        "answer_no",
        STORE_SURVEY_FIELDS,
    )
    return answers.select(
        "businessentityid", "answer_no", "businessname", *STORE_SURVEY_FIELDS
    )


def candidate_profiles(warehouse: Warehouse) -> DataFrame:
    """Return every candidate with the name, skills, address and contact data from their resume."""
    profiles = shredding.shred(
        warehouse.candidates(), "resumexml", "Resume", RESUME_FIELDS
    )
    return profiles.select(
        "jobcandidateid", "businessentityid", *RESUME_FIELDS, "modifieddate"
    )


def candidate_employment(warehouse: Warehouse) -> DataFrame:
    """Return one row per employment entry in each resume."""
    resumes = warehouse.candidates().select("jobcandidateid", "resumexml")
    return shredding.shred_children(
        resumes, "resumexml", "Resume", "Employment", "employment_no", EMPLOYMENT_FIELDS
    )


def candidate_education(warehouse: Warehouse) -> DataFrame:
    """Return one row per education entry in each resume."""
    resumes = warehouse.candidates().select("jobcandidateid", "resumexml")
    return shredding.shred_children(
        resumes, "resumexml", "Resume", "Education", "education_no", EDUCATION_FIELDS
    )


def product_model_catalog(warehouse: Warehouse) -> DataFrame:
    """Return the catalog entry of every product model that has one."""
    catalog_models = warehouse.product_models().filter("catalogdescription IS NOT NULL")
    entries = shredding.shred(
        catalog_models, "catalogdescription", "ProductDescription", CATALOG_FIELDS
    )
    return entries.select(
        "productmodelid", "modelname", *CATALOG_FIELDS, *_AUDIT_COLUMNS
    )


def product_model_instructions(warehouse: Warehouse) -> DataFrame:
    """Return one row per manufacturing step, with its work location's hours and the model's introductory text."""
    xml_paths = [
        *shredding.get_item_paths(WORK_LOCATION_FIELDS, "Location"),
        "Location/step",
    ]
    key_columns = ("productmodelid", "location_no", "step_no")
    return (
        shredding.parse_xml_documents(
            warehouse.product_models(), "instructions", "root", xml_paths
        )
        .transform(shredding.with_items, {"instructions": Item("")})
        .transform(shredding.each_child, "Location", "location_no")
        .transform(shredding.with_items, WORK_LOCATION_FIELDS)
        .transform(shredding.each_child, "step", "step_no")
        .transform(shredding.with_items, {"step": Item("", cut=1024)})
        .select(
            *key_columns,
            "modelname",
            "instructions",
            *WORK_LOCATION_FIELDS,
            "step",
            *_AUDIT_COLUMNS,
        )
    )


def find_malformed_documents(warehouse: Warehouse) -> DataFrame:
    """Return every malformed XML value in the source tables, with its table, column and row ID."""

    def unpivot_xml_columns(table: str) -> DataFrame:
        df = warehouse.table(table)
        documents = df.unpivot(
            df.columns[0], list(XML_COLUMNS[table]), "column_name", "document"
        )
        return prepend_literal_columns(
            documents.selectExpr(
                "column_name", f"{df.columns[0]} AS row_id", "document"
            ),
            table_name=table,
        )

    malformed = shredding.filter_malformed_xml(
        union_by_name(map(unpivot_xml_columns, XML_COLUMNS)), "document"
    )
    return malformed.selectExpr(
        "table_name",
        "column_name",
        "row_id",
        "length(document) AS text_length",
        "document",
    )
