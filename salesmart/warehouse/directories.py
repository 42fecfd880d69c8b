"""Contact and address directories for employees, customers, stores and vendors.

Each person has one row per combination of address, phone and email. Addresses with an unknown
state or country are dropped, and views with address columns exclude anyone left without an address.
"""

from pyspark.sql import DataFrame

from salesmart.warehouse.model import Warehouse

NAME_COLUMNS = ("title", "firstname", "middlename", "lastname", "suffix")
CONTACT_COLUMNS = ("phonenumber", "phonenumbertype", "emailaddress", "emailpromotion")
POSTAL_ADDRESS_COLUMNS = (
    "addressline1",
    "addressline2",
    "city",
    "stateprovincename",
    "postalcode",
    "countryregionname",
)

_ENTITY_ID_COLUMN = "businessentityid"


def states_with_countries(warehouse: Warehouse) -> DataFrame:
    """Return states with their country name, excluding states with no matching country."""
    return (
        warehouse.states()
        .join(warehouse.countries(), "countryregioncode")
        .select(
            "stateprovinceid",
            "stateprovincecode",
            "isonlystateprovinceflag",
            "stateprovincename",
            "territoryid",
            "countryregioncode",
            "countryregionname",
        )
    )


def _get_postal_addresses(warehouse: Warehouse) -> DataFrame:
    addresses = warehouse.addresses().join(
        states_with_countries(warehouse), "stateprovinceid"
    )
    return addresses.select(
        _ENTITY_ID_COLUMN, "addressid", "addresstypeid", *POSTAL_ADDRESS_COLUMNS
    )


def _get_addresses_with_type(warehouse: Warehouse) -> DataFrame:
    return _get_postal_addresses(warehouse).join(
        warehouse.address_types(), "addresstypeid"
    )


def _get_staff_contact_details(warehouse: Warehouse, staff: DataFrame) -> DataFrame:
    staff_with_names = staff.join(warehouse.persons(), _ENTITY_ID_COLUMN)
    return warehouse.with_channels(
        _get_postal_addresses(warehouse).join(staff_with_names, _ENTITY_ID_COLUMN)
    )


def employee_directory(warehouse: Warehouse) -> DataFrame:
    """Return current and former employees with their job title and contact details."""
    return _get_staff_contact_details(warehouse, warehouse.employees()).select(
        _ENTITY_ID_COLUMN,
        *NAME_COLUMNS,
        "jobtitle",
        *CONTACT_COLUMNS,
        *POSTAL_ADDRESS_COLUMNS,
        "additionalcontactinfo",
    )


def sales_person_directory(warehouse: Warehouse) -> DataFrame:
    """Return salespeople with their contact details, territory (if known) and sales metrics."""
    sales_people = warehouse.sales_people().join(
        warehouse.territories(), "territoryid", "left"
    )
    sales_columns = (
        "territoryname",
        "territorygroup",
        "salesquota",
        "salesytd",
        "saleslastyear",
    )
    return _get_staff_contact_details(warehouse, sales_people).select(
        _ENTITY_ID_COLUMN,
        *NAME_COLUMNS,
        "jobtitle",
        *CONTACT_COLUMNS,
        *POSTAL_ADDRESS_COLUMNS,
        *sales_columns,
    )


def individual_customer_directory(warehouse: Warehouse) -> DataFrame:
    """Return individual customers with their contact details and demographics survey XML."""
    customers = warehouse.individual_customers().join(
        _get_addresses_with_type(warehouse), _ENTITY_ID_COLUMN
    )
    return warehouse.with_channels(customers).select(
        _ENTITY_ID_COLUMN,
        *NAME_COLUMNS,
        *CONTACT_COLUMNS,
        "addresstype",
        *POSTAL_ADDRESS_COLUMNS,
        "demographics",
    )


def _get_business_contacts(warehouse: Warehouse, businesses: DataFrame) -> DataFrame:
    contacts = warehouse.contacts().join(
        businesses.selectExpr(f"{_ENTITY_ID_COLUMN} AS contactofid", "businessname"),
        "contactofid",
    )
    return warehouse.with_channels(contacts).selectExpr(
        f"contactofid AS {_ENTITY_ID_COLUMN}",
        "businessname",
        "contacttype",
        *NAME_COLUMNS,
        *CONTACT_COLUMNS,
    )


def store_contacts(warehouse: Warehouse) -> DataFrame:
    """Return each store's contacts with their contact type, phone numbers and email addresses."""
    return _get_business_contacts(warehouse, warehouse.stores())


def vendor_contacts(warehouse: Warehouse) -> DataFrame:
    """Return each vendor's contacts with their contact type, phone numbers and email addresses."""
    return _get_business_contacts(warehouse, warehouse.vendors())


def _get_business_addresses(warehouse: Warehouse, businesses: DataFrame) -> DataFrame:
    return businesses.join(
        _get_addresses_with_type(warehouse), _ENTITY_ID_COLUMN
    ).select(
        _ENTITY_ID_COLUMN,
        "addressid",
        "addresstypeid",
        "businessname",
        "addresstype",
        *POSTAL_ADDRESS_COLUMNS,
    )


def store_addresses(warehouse: Warehouse) -> DataFrame:
    """Return one row per store, address and address type."""
    return _get_business_addresses(warehouse, warehouse.stores())


def vendor_addresses(warehouse: Warehouse) -> DataFrame:
    """Return one row per vendor, address and address type."""
    return _get_business_addresses(warehouse, warehouse.vendors())
