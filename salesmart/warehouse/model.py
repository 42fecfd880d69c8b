"""A common interface to warehouse entities, independent of the physical schema.

Views and sales models read through a ``Warehouse`` instead of referencing tables directly.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from salesmart.sources.tables import read_table


class Warehouse:
    """Data access layer over the nested source tables (``business_entities``, ``code_lists``, ...)."""

    def __init__(self, table_reader: Callable[[str], DataFrame]):
        self.table = cache(table_reader)

    @staticmethod
    def in_folder(spark: SparkSession, data_dir: str) -> Warehouse:
        """Create a warehouse that reads its source tables from ``data_dir``."""
        return Warehouse(partial(read_table, spark, data_dir))

    def _entities(self, kind: str) -> DataFrame:
        return self.table("business_entities").filter(f"entitykind = '{kind}'")

    def _entries(self, list_name: str, *columns: str) -> DataFrame:
        return (
            self.table("code_lists")
            .filter(f"list_name = '{list_name}'")
            .selectExpr(*columns)
        )

    def persons(self) -> DataFrame:
        """Return persons keyed by ``businessentityid``, with their name and XML columns."""
        return self._entities("person")

    def with_channels(self, persons: DataFrame) -> DataFrame:
        """Return one row per person, ``phonenumber`` and ``emailaddress``, with nulls for missing values."""
        phone_types = self._entries(
            "PhoneNumberType", "entry_code AS typecode", "entry_name AS phonenumbertype"
        )
        phones = persons.selectExpr("*", "inline_outer(phones)").join(
            phone_types, "typecode", "left"
        )
        return phones.selectExpr("*", "explode_outer(emails) AS emailaddress")

    def individual_customers(self) -> DataFrame:
        """Return persons with a ``customerid`` that is not linked to a store."""
        return self.persons().filter("customerid IS NOT NULL AND storeid IS NULL")

    def contacts(self) -> DataFrame:
        """Return business contacts with their ``contacttype``; ``contactofid`` identifies the business."""
        contact_types = self._entries(
            "ContactType", "entry_id AS contacttypeid", "entry_name AS contacttype"
        )
        return self.persons().drop("businessname").join(contact_types, "contacttypeid")

    def stores(self) -> DataFrame:
        """Return stores with their ``businessname`` and survey XML."""
        return self._entities("store").select(
            "businessentityid", "businessname", "demographics"
        )

    def vendors(self) -> DataFrame:
        """Return vendors with their ``businessname``."""
        return self._entities("vendor").select("businessentityid", "businessname")

    def addresses(self) -> DataFrame:
        """Return one row per address, business entity and address type."""
        return self.table("addresses").drop("modifieddate")

    def address_types(self) -> DataFrame:
        """Return the ``addresstype`` for each address type ID."""
        return self._entries(
            "AddressType", "entry_id AS addresstypeid", "entry_name AS addresstype"
        )

    def states(self) -> DataFrame:
        """Return states and provinces with their territory ID and country code."""
        return self._entries(
            "StateProvince",
            "entry_id AS stateprovinceid",
            "rtrim(entry_code) AS stateprovincecode",
            "isonlystateprovinceflag",
            "entry_name AS stateprovincename",
            "parent_id AS territoryid",
            "countryregioncode",
        )

    def countries(self) -> DataFrame:
        """Return the ``countryregionname`` for each country code."""
        return self._entries(
            "CountryRegion",
            "entry_code AS countryregioncode",
            "entry_name AS countryregionname",
        )

    def territories(self) -> DataFrame:
        """Return each sales territory's name and group."""
        return self._entries(
            "SalesTerritory",
            "entry_id AS territoryid",
            "entry_name AS territoryname",
            "group_name AS territorygroup",
        )

    def employees(self) -> DataFrame:
        """Return each employee's ``jobtitle``."""
        return self.table("employees").select("businessentityid", "jobtitle")

    def sales_people(self) -> DataFrame:
        """Return salespeople with their territory, quota and sales figures."""
        return (
            self.table("employees")
            .filter("salespersonflag")
            .select("businessentityid", "jobtitle", *_SALESPERSON_COLUMNS)
        )

    def assignments(self) -> DataFrame:
        """Return each employee's department and shift assignment history."""
        return self.table("employees").selectExpr(
            "businessentityid", "jobtitle", "inline(departmenthistory)"
        )

    def departments(self) -> DataFrame:
        """Return each department's name and group."""
        return self._entries(
            "Department",
            "entry_code AS departmentcode",
            "entry_name AS department",
            "group_name AS groupname",
        )

    def shifts(self) -> DataFrame:
        """Return each shift's code and name."""
        return self._entries("Shift", "entry_code AS shiftcode", "entry_name AS shift")

    def candidates(self) -> DataFrame:
        """Return job candidates with their ``resumexml``."""
        return self.table("job_candidates")

    def products(self) -> DataFrame:
        """Return products with their ``productname``, model and subcategory."""
        return self.table("products")

    def product_models(self) -> DataFrame:
        """Return product models with their ``modelname`` and XML columns."""
        return self.table("product_models")

    def model_descriptions(self) -> DataFrame:
        """Return one row per product model and description, with ``cultureid`` right-trimmed."""
        models = self.product_models().selectExpr(
            "productmodelid", "modelname", "inline(array_compact(descriptions))"
        )
        return models.selectExpr(
            "productmodelid",
            "modelname",
            "rtrim(cultureid) AS cultureid",
            "description",
        )

    def subcategories(self) -> DataFrame:
        """Return each product ``subcategory`` with its parent category ID."""
        return self._entries(
            "ProductSubcategory",
            "entry_id AS productsubcategoryid",
            "entry_name AS subcategory",
            "parent_id AS productcategoryid",
        )

    def categories(self) -> DataFrame:
        """Return each top-level product ``category``."""
        return self._entries(
            "ProductCategory", "entry_id AS productcategoryid", "entry_name AS category"
        )

    def order_headers(self) -> DataFrame:
        """Return sales order headers, including all revisions."""
        return self.table("sales_order_header")

    def order_lines(self) -> DataFrame:
        """Return sales order line items."""
        return self.table("sales_order_detail")


_SALESPERSON_COLUMNS = ("territoryid", "salesquota", "salesytd", "saleslastyear")


class InstalledWarehouse(Warehouse):
    """Warehouse backed by the 68 normalised catalog tables loaded during installation."""

    def _pick(self, table_name: str, *columns: str) -> DataFrame:
        return self.table(table_name).selectExpr(*columns)

    def persons(self) -> DataFrame:
        return self.table("person.person")

    def with_channels(self, persons: DataFrame) -> DataFrame:
        phones = self._pick(
            "person.personphone", "businessentityid", "phonenumber", "phonenumbertypeid"
        ).join(
            self._pick(
                "person.phonenumbertype", "phonenumbertypeid", "name AS phonenumbertype"
            ),
            "phonenumbertypeid",
            "left",
        )
        emails = self._pick("person.emailaddress", "businessentityid", "emailaddress")
        return persons.join(phones, "businessentityid", "left").join(
            emails, "businessentityid", "left"
        )

    def individual_customers(self) -> DataFrame:
        customers = self._pick(
            "sales.customer", "personid AS businessentityid", "customerid", "storeid"
        )
        return self.persons().join(
            customers.filter("storeid IS NULL"), "businessentityid"
        )

    def contacts(self) -> DataFrame:
        contact_types = self._pick(
            "person.contacttype", "contacttypeid", "name AS contacttype"
        )
        entity_contacts = self._pick(
            "person.businessentitycontact",
            "personid AS businessentityid",
            "businessentityid AS contactofid",
            "contacttypeid",
        )
        return self.persons().join(
            entity_contacts.join(contact_types, "contacttypeid"), "businessentityid"
        )

    def stores(self) -> DataFrame:
        return self._pick(
            "sales.store", "businessentityid", "name AS businessname", "demographics"
        )

    def vendors(self) -> DataFrame:
        return self._pick(
            "purchasing.vendor", "businessentityid", "name AS businessname"
        )

    def addresses(self) -> DataFrame:
        entity_addresses = self._pick(
            "person.businessentityaddress",
            "addressid",
            "businessentityid",
            "addresstypeid",
        )
        return entity_addresses.join(
            self.table("person.address").drop("rowguid", "modifieddate"), "addressid"
        )

    def address_types(self) -> DataFrame:
        return self._pick("person.addresstype", "addresstypeid", "name AS addresstype")

    def states(self) -> DataFrame:
        return self.table("person.stateprovince").withColumnRenamed(
            "name", "stateprovincename"
        )

    def countries(self) -> DataFrame:
        return self._pick(
            "person.countryregion", "countryregioncode", "name AS countryregionname"
        )

    def territories(self) -> DataFrame:
        return self._pick(
            "sales.salesterritory",
            "territoryid",
            "name AS territoryname",
            "`group` AS territorygroup",
        )

    def employees(self) -> DataFrame:
        return self._pick("humanresources.employee", "businessentityid", "jobtitle")

    def sales_people(self) -> DataFrame:
        salespeople = self._pick(
            "sales.salesperson", "businessentityid", *_SALESPERSON_COLUMNS
        )
        return self.employees().join(salespeople, "businessentityid")

    def assignments(self) -> DataFrame:
        department_history = self._pick(
            "humanresources.employeedepartmenthistory",
            "businessentityid",
            "string(departmentid) AS departmentcode",
            "string(shiftid) AS shiftcode",
            "startdate",
            "enddate",
        )
        return self.employees().join(department_history, "businessentityid")

    def departments(self) -> DataFrame:
        return self._pick(
            "humanresources.department",
            "string(departmentid) AS departmentcode",
            "name AS department",
            "groupname",
        )

    def shifts(self) -> DataFrame:
        return self._pick(
            "humanresources.shift", "string(shiftid) AS shiftcode", "name AS shift"
        )

    def candidates(self) -> DataFrame:
        return self.table("humanresources.jobcandidate").withColumnRenamed(
            "resume", "resumexml"
        )

    def products(self) -> DataFrame:
        return self.table("production.product").withColumnRenamed("name", "productname")

    def product_models(self) -> DataFrame:
        return self.table("production.productmodel").withColumnRenamed(
            "name", "modelname"
        )

    def model_descriptions(self) -> DataFrame:
        return (
            self.table("production.productmodelproductdescriptionculture")
            .join(self.table("production.productdescription"), "productdescriptionid")
            .join(self.product_models(), "productmodelid")
            .select("productmodelid", "modelname", "cultureid", "description")
        )

    def subcategories(self) -> DataFrame:
        return self._pick(
            "production.productsubcategory",
            "productsubcategoryid",
            "name AS subcategory",
            "productcategoryid",
        )

    def categories(self) -> DataFrame:
        return self._pick(
            "production.productcategory", "productcategoryid", "name AS category"
        )

    def order_headers(self) -> DataFrame:
        return self.table("sales.salesorderheader").withColumnRenamed(
            "comment", "ordercomment"
        )

    def order_lines(self) -> DataFrame:
        return self.table("sales.salesorderdetail")
