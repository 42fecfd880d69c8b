"""Fields, keys and validation rules for the person and location extracts."""

from salesmart.operators.quality import one_of
from salesmart.warehouse.layouts import fields as f

LAYOUTS = (
    f.layout(
        "BusinessEntity",
        "be",
        "The ids of persons, stores and vendors.",
        dict(businessentityid=f.ID, **f.AUDIT_FIELDS),
    ),
    f.layout(
        "Person",
        "p",
        "Everybody known by name: staff, customers and business contacts.",
        dict(
            businessentityid=f.foreign_key("BusinessEntity"),
            persontype=f.code(2),
            namestyle=f.default(f.FLAG, "0"),
            title=f.optional(f.text(8)),
            firstname=f.NAME,
            middlename=f.optional(f.NAME),
            lastname=f.NAME,
            suffix=f.optional(f.text(10)),
            emailpromotion=f.default(f.INT, "0"),
            additionalcontactinfo=f.XML,
            demographics=f.XML,
            **f.AUDIT_FIELDS,
        ),
        rules={
            "persontype": one_of("persontype", "SC", "VC", "IN", "EM", "SP", "GC"),
            "emailpromotion": "emailpromotion BETWEEN 0 AND 2",
        },
    ),
    f.layout(
        "StateProvince",
        "sp",
        "States, with the country and sales territory that each lies in.",
        dict(
            stateprovinceid=f.ID,
            stateprovincecode=f.code(3),
            countryregioncode=f.foreign_key("CountryRegion", f.text(3)),
            isonlystateprovinceflag=f.default(f.FLAG, "1"),
            name=f.NAME,
            territoryid=f.foreign_key("SalesTerritory"),
            **f.AUDIT_FIELDS,
        ),
    ),
    f.layout(
        "Address",
        "a",
        "Postal addresses, each kept once however many entities use it.",
        dict(
            addressid=f.ID,
            addressline1=f.text(60),
            addressline2=f.optional(f.text(60)),
            city=f.text(30),
            stateprovinceid=f.foreign_key("StateProvince"),
            postalcode=f.text(15),
            spatiallocation=f.optional(f.text(44)),
            **f.AUDIT_FIELDS,
        ),
    ),
    f.layout(
        "AddressType",
        "at",
        "The roles that an address can play.",
        dict(addresstypeid=f.ID, name=f.NAME, **f.AUDIT_FIELDS),
    ),
    f.layout(
        "BusinessEntityAddress",
        "bea",
        "Which entity uses which address in which role.",
        dict(
            businessentityid=f.foreign_key("BusinessEntity"),
            addressid=f.foreign_key("Address"),
            addresstypeid=f.foreign_key("AddressType"),
            **f.AUDIT_FIELDS,
        ),
        key=("businessentityid", "addressid", "addresstypeid"),
    ),
    f.layout(
        "ContactType",
        "ct",
        "The roles of business contacts.",
        dict(contacttypeid=f.ID, name=f.NAME, **f.MODIFIED_DATE_FIELDS),
    ),
    f.layout(
        "BusinessEntityContact",
        "bec",
        "Who speaks for which store or vendor, and in which role.",
        dict(
            businessentityid=f.foreign_key("BusinessEntity"),
            personid=f.foreign_key("Person"),
            contacttypeid=f.foreign_key("ContactType"),
            **f.AUDIT_FIELDS,
        ),
        key=("businessentityid", "personid", "contacttypeid"),
    ),
    f.layout(
        "EmailAddress",
        "e",
        "The email addresses of persons.",
        dict(
            businessentityid=f.foreign_key("Person"),
            emailaddressid=f.ID,
            emailaddress=f.optional(f.text(50)),
            **f.AUDIT_FIELDS,
        ),
        key=("businessentityid", "emailaddressid"),
        alias_id="emailaddressid",
    ),
    f.layout(
        "Password",
        "pa",
        "Salted password digests of persons.",
        dict(
            businessentityid=f.foreign_key("Person"),
            passwordhash=f.text(128),
            passwordsalt=f.text(10),
            **f.AUDIT_FIELDS,
        ),
    ),
    f.layout(
        "PhoneNumberType",
        "pnt",
        "The kinds of phone.",
        dict(phonenumbertypeid=f.ID, name=f.NAME, **f.MODIFIED_DATE_FIELDS),
    ),
    f.layout(
        "PersonPhone",
        "pp",
        "The phone numbers of persons.",
        dict(
            businessentityid=f.foreign_key("Person"),
            phonenumber=f.text(25),
            phonenumbertypeid=f.foreign_key("PhoneNumberType"),
            **f.MODIFIED_DATE_FIELDS,
        ),
        key=("businessentityid", "phonenumber", "phonenumbertypeid"),
    ),
    f.layout(
        "CountryRegion",
        "cr",
        "Countries by code.",
        dict(countryregioncode=f.text(3), name=f.NAME, **f.MODIFIED_DATE_FIELDS),
        alias_id=None,
    ),
)
