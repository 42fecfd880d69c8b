"""Schemas, keys and validation rules for the vendor and purchasing extracts."""

from salesmart.operators.quality import not_negative, positive
from salesmart.warehouse.layouts import fields as f

LAYOUTS = (
    f.layout(
        "ProductVendor",
        "pv",
        "The terms on which a vendor supplies a product.",
        dict(
            productid=f.foreign_key("Product"),
            businessentityid=f.foreign_key("Vendor"),
            averageleadtime=f.INT,
            standardprice=f.MONEY,
            lastreceiptcost=f.optional(f.MONEY),
            lastreceiptdate=f.optional(f.TIMESTAMP),
            minorderqty=f.INT,
            maxorderqty=f.INT,
            onorderqty=f.optional(f.INT),
            unitmeasurecode=f.foreign_key("UnitMeasure", f.code(3)),
            **f.MODIFIED_DATE_FIELDS,
        ),
        key=("productid", "businessentityid"),
        rules={
            **positive(
                "averageleadtime",
                "standardprice",
                "lastreceiptcost",
                "minorderqty",
                "maxorderqty",
            ),
            **not_negative("onorderqty"),
        },
    ),
    f.layout(
        "PurchaseOrderDetail",
        "pod",
        "The lines of purchase orders, with what was received and rejected.",
        dict(
            purchaseorderid=f.foreign_key("PurchaseOrderHeader"),
            purchaseorderdetailid=f.ID,
            duedate=f.TIMESTAMP,
            orderqty=f.SMALLINT,
            productid=f.foreign_key("Product"),
            unitprice=f.MONEY,
            linetotal=f.computed(f.MONEY, "orderqty * unitprice"),
            receivedqty=f.QUANTITY,
            rejectedqty=f.QUANTITY,
            stockedqty=f.computed(f.MONEY, "receivedqty - rejectedqty"),
            **f.MODIFIED_DATE_FIELDS,
        ),
        key=("purchaseorderid", "purchaseorderdetailid"),
        alias_id="purchaseorderdetailid",
        rules={
            **positive("orderqty"),
            **not_negative("unitprice", "receivedqty", "rejectedqty"),
        },
    ),
    f.layout(
        "PurchaseOrderHeader",
        "poh",
        "Orders placed with vendors.",
        dict(
            purchaseorderid=f.ID,
            revisionnumber=f.default(f.SMALLINT, "0"),
            status=f.default(f.SMALLINT, "1"),
            employeeid=f.foreign_key("Employee"),
            vendorid=f.foreign_key("Vendor"),
            shipmethodid=f.foreign_key("ShipMethod"),
            orderdate=f.TIMESTAMP_DEFAULT_NOW,
            shipdate=f.optional(f.TIMESTAMP),
            subtotal=f.MONEY_DEFAULT_ZERO,
            taxamt=f.MONEY_DEFAULT_ZERO,
            freight=f.MONEY_DEFAULT_ZERO,
            totaldue=f.computed(f.MONEY, "subtotal + taxamt + freight"),
            **f.MODIFIED_DATE_FIELDS,
        ),
        rules={
            "status": "status BETWEEN 1 AND 4",
            "shipdate": "shipdate >= orderdate",
            **not_negative("subtotal", "taxamt", "freight"),
        },
    ),
    f.layout(
        "ShipMethod",
        "sm",
        "Carriers and their charges.",
        dict(
            shipmethodid=f.ID,
            name=f.NAME,
            shipbase=f.MONEY_DEFAULT_ZERO,
            shiprate=f.MONEY_DEFAULT_ZERO,
            **f.AUDIT_FIELDS,
        ),
        rules=positive("shipbase", "shiprate"),
    ),
    f.layout(
        "Vendor",
        "v",
        "Suppliers and their standing.",
        dict(
            businessentityid=f.foreign_key("BusinessEntity"),
            accountnumber=f.text(15),
            name=f.NAME,
            creditrating=f.SMALLINT,
            preferredvendorstatus=f.default(f.FLAG, "1"),
            activeflag=f.default(f.FLAG, "1"),
            purchasingwebserviceurl=f.optional(f.text(1024)),
            **f.MODIFIED_DATE_FIELDS,
        ),
        rules={"creditrating": "creditrating BETWEEN 1 AND 5"},
    ),
)
