"""Schemas, keys and validation rules for the customer, sales order and salesperson extracts."""

from salesmart.operators.quality import not_negative, positive
from salesmart.warehouse.layouts import fields as f

_CURRENCY_FK = f.foreign_key("Currency", f.code(3))
_COUNTRY_FK = f.foreign_key("CountryRegion", f.text(3))

LAYOUTS = (
    f.layout(
        "CountryRegionCurrency",
        "crc",
        "Which currencies are used in which country.",
        dict(
            countryregioncode=_COUNTRY_FK,
            currencycode=_CURRENCY_FK,
            **f.MODIFIED_DATE_FIELDS,
        ),
        key=("countryregioncode", "currencycode"),
        alias_id=None,
    ),
    f.layout(
        "CreditCard",
        "cc",
        "The cards that customers pay with.",
        dict(
            creditcardid=f.ID,
            cardtype=f.text(50),
            cardnumber=f.text(25),
            expmonth=f.SMALLINT,
            expyear=f.SMALLINT,
            **f.MODIFIED_DATE_FIELDS,
        ),
    ),
    f.layout(
        "Currency",
        "cu",
        "Currencies by code.",
        dict(currencycode=f.code(3), name=f.NAME, **f.MODIFIED_DATE_FIELDS),
    ),
    f.layout(
        "CurrencyRate",
        "cr",
        "Each day's mean and closing rate between two currencies.",
        dict(
            currencyrateid=f.ID,
            currencyratedate=f.TIMESTAMP,
            fromcurrencycode=_CURRENCY_FK,
            tocurrencycode=_CURRENCY_FK,
            averagerate=f.MONEY,
            endofdayrate=f.MONEY,
            **f.MODIFIED_DATE_FIELDS,
        ),
        alias_id=None,
    ),
    f.layout(
        "Customer",
        "c",
        "Accounts that place orders, for a person or for a store.",
        dict(
            customerid=f.ID,
            personid=f.optional(f.foreign_key("Person")),
            storeid=f.optional(f.foreign_key("Store")),
            territoryid=f.optional(f.foreign_key("SalesTerritory")),
            accountnumber=f.computed(
                f.LONG_TEXT, "format_string('AW%08d', customerid)"
            ),
            **f.AUDIT_FIELDS,
        ),
    ),
    f.layout(
        "PersonCreditCard",
        "pcc",
        "Who holds which card.",
        dict(
            businessentityid=f.foreign_key("Person"),
            creditcardid=f.foreign_key("CreditCard"),
            **f.MODIFIED_DATE_FIELDS,
        ),
        key=("businessentityid", "creditcardid"),
    ),
    f.layout(
        "SalesOrderDetail",
        "sod",
        "The lines of sales orders.",
        dict(
            salesorderid=f.foreign_key("SalesOrderHeader"),
            salesorderdetailid=f.ID,
            carriertrackingnumber=f.optional(f.text(25)),
            orderqty=f.SMALLINT,
            productid=f.ID,
            specialofferid=f.ID,
            unitprice=f.MONEY,
            unitpricediscount=f.MONEY_DEFAULT_ZERO,
            linetotal=f.computed(
                f.MONEY, "unitprice * (1 - unitpricediscount) * orderqty"
            ),
            **f.AUDIT_FIELDS,
        ),
        key=("salesorderid", "salesorderdetailid"),
        alias_id="salesorderdetailid",
        rules={
            **positive("orderqty"),
            **not_negative("unitprice", "unitpricediscount"),
        },
        composite_references={("specialofferid", "productid"): "SpecialOfferProduct"},
    ),
    f.layout(
        "SalesOrderHeader",
        "soh",
        "Orders placed by customers.",
        dict(
            salesorderid=f.ID,
            revisionnumber=f.default(f.SMALLINT, "0"),
            orderdate=f.TIMESTAMP_DEFAULT_NOW,
            duedate=f.TIMESTAMP,
            shipdate=f.optional(f.TIMESTAMP),
            status=f.default(f.SMALLINT, "1"),
            onlineorderflag=f.default(f.FLAG, "1"),
            salesordernumber=f.computed(f.text(23), "'SO' || salesorderid"),
            purchaseordernumber=f.optional(f.text(25)),
            accountnumber=f.optional(f.text(15)),
            customerid=f.foreign_key("Customer"),
            salespersonid=f.optional(f.foreign_key("SalesPerson")),
            territoryid=f.optional(f.foreign_key("SalesTerritory")),
            billtoaddressid=f.foreign_key("Address"),
            shiptoaddressid=f.foreign_key("Address"),
            shipmethodid=f.foreign_key("ShipMethod"),
            creditcardid=f.optional(f.foreign_key("CreditCard")),
            creditcardapprovalcode=f.optional(f.text(15)),
            currencyrateid=f.optional(f.foreign_key("CurrencyRate")),
            subtotal=f.MONEY_DEFAULT_ZERO,
            taxamt=f.MONEY_DEFAULT_ZERO,
            freight=f.MONEY_DEFAULT_ZERO,
            totaldue=f.optional(f.MONEY),
            comment=f.optional(f.text(128)),
            **f.AUDIT_FIELDS,
        ),
        rules={
            "status": "status BETWEEN 0 AND 8",
            "duedate": "duedate >= orderdate",
            "shipdate": "shipdate >= orderdate",
            **not_negative("subtotal", "taxamt", "freight"),
        },
    ),
    f.layout(
        "SalesOrderHeaderSalesReason",
        "sohsr",
        "The reasons that the buyer gave for an order.",
        dict(
            salesorderid=f.foreign_key("SalesOrderHeader"),
            salesreasonid=f.foreign_key("SalesReason"),
            **f.MODIFIED_DATE_FIELDS,
        ),
        key=("salesorderid", "salesreasonid"),
        alias_id=None,
    ),
    f.layout(
        "SalesPerson",
        "sp",
        "Employees who sell, with their territory, quota and results.",
        dict(
            businessentityid=f.foreign_key("Employee"),
            territoryid=f.optional(f.foreign_key("SalesTerritory")),
            salesquota=f.optional(f.MONEY),
            bonus=f.MONEY_DEFAULT_ZERO,
            commissionpct=f.MONEY_DEFAULT_ZERO,
            salesytd=f.MONEY_DEFAULT_ZERO,
            saleslastyear=f.MONEY_DEFAULT_ZERO,
            **f.AUDIT_FIELDS,
        ),
        rules={
            **positive("salesquota"),
            **not_negative("bonus", "commissionpct", "salesytd", "saleslastyear"),
        },
    ),
    f.layout(
        "SalesPersonQuotaHistory",
        "spqh",
        "The quota set for a sales person on each date.",
        dict(
            businessentityid=f.foreign_key("SalesPerson"),
            quotadate=f.TIMESTAMP,
            salesquota=f.MONEY,
            **f.AUDIT_FIELDS,
        ),
        key=("businessentityid", "quotadate"),
        rules=positive("salesquota"),
    ),
    f.layout(
        "SalesReason",
        "sr",
        "The reasons for buying that customers can give.",
        dict(
            salesreasonid=f.ID, name=f.NAME, reasontype=f.NAME, **f.MODIFIED_DATE_FIELDS
        ),
    ),
    f.layout(
        "SalesTaxRate",
        "tr",
        "The taxes levied in each state.",
        dict(
            salestaxrateid=f.ID,
            stateprovinceid=f.foreign_key("StateProvince"),
            taxtype=f.SMALLINT,
            taxrate=f.MONEY_DEFAULT_ZERO,
            name=f.NAME,
            **f.AUDIT_FIELDS,
        ),
        rules={"taxtype": "taxtype BETWEEN 1 AND 3"},
    ),
    f.layout(
        "SalesTerritory",
        "st",
        "Territories, with their sales and costs this year and last.",
        dict(
            territoryid=f.ID,
            name=f.NAME,
            countryregioncode=_COUNTRY_FK,
            group=f.text(50),
            salesytd=f.MONEY_DEFAULT_ZERO,
            saleslastyear=f.MONEY_DEFAULT_ZERO,
            costytd=f.MONEY_DEFAULT_ZERO,
            costlastyear=f.MONEY_DEFAULT_ZERO,
            **f.AUDIT_FIELDS,
        ),
        rules=not_negative("salesytd", "saleslastyear", "costytd", "costlastyear"),
    ),
    f.layout(
        "SalesTerritoryHistory",
        "sth",
        "Which territory a sales person covered in each period.",
        dict(
            businessentityid=f.foreign_key("SalesPerson"),
            territoryid=f.foreign_key("SalesTerritory"),
            **f.PERIOD_FIELDS,
            **f.AUDIT_FIELDS,
        ),
        key=("businessentityid", "startdate", "territoryid"),
        alias_id="territoryid",
        rules=f.PERIOD_RULES,
    ),
    f.layout(
        "ShoppingCartItem",
        "sci",
        "Items in online carts that have not become orders yet.",
        dict(
            shoppingcartitemid=f.ID,
            shoppingcartid=f.text(50),
            quantity=f.default(f.INT, "1"),
            productid=f.foreign_key("Product"),
            datecreated=f.TIMESTAMP_DEFAULT_NOW,
            **f.MODIFIED_DATE_FIELDS,
        ),
        rules=positive("quantity"),
    ),
    f.layout(
        "SpecialOffer",
        "so",
        "Discounts, with the period and the quantities they apply to.",
        dict(
            specialofferid=f.ID,
            description=f.text(255),
            discountpct=f.MONEY_DEFAULT_ZERO,
            type=f.text(50),
            category=f.text(50),
            startdate=f.TIMESTAMP,
            enddate=f.TIMESTAMP,
            minqty=f.default(f.INT, "0"),
            maxqty=f.optional(f.INT),
            **f.AUDIT_FIELDS,
        ),
        rules={**f.PERIOD_RULES, **not_negative("discountpct", "minqty", "maxqty")},
    ),
    f.layout(
        "SpecialOfferProduct",
        "sop",
        "Which products an offer covers.",
        dict(
            specialofferid=f.foreign_key("SpecialOffer"),
            productid=f.foreign_key("Product"),
            **f.AUDIT_FIELDS,
        ),
        key=("specialofferid", "productid"),
    ),
    f.layout(
        "Store",
        "s",
        "Resellers, with their sales person and survey XML.",
        dict(
            businessentityid=f.foreign_key("BusinessEntity"),
            name=f.NAME,
            salespersonid=f.optional(f.foreign_key("SalesPerson")),
            demographics=f.XML,
            **f.AUDIT_FIELDS,
        ),
    ),
)
