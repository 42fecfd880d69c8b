"""Schemas, keys and validation rules for the product and manufacturing extracts."""

from salesmart.operators.quality import not_negative, one_of, positive
from salesmart.warehouse.layouts import fields as f

_UNIT_MEASURE_FK = f.foreign_key("UnitMeasure", f.code(3))
_TRANSACTION_FIELDS = dict(
    transactionid=f.ID,
    productid=f.ID,
    referenceorderid=f.ID,
    referenceorderlineid=f.default(f.INT, "0"),
    transactiondate=f.TIMESTAMP_DEFAULT_NOW,
    transactiontype=f.padded(1),
    quantity=f.INT,
    actualcost=f.MONEY,
    **f.MODIFIED_DATE_FIELDS,
)
_TRANSACTION_RULES = {"transactiontype": one_of("transactiontype", "W", "S", "P")}

LAYOUTS = (
    f.layout(
        "BillOfMaterials",
        "bom",
        "How many of a component go into an assembly; a row without assembly names a finished product.",
        dict(
            billofmaterialsid=f.ID,
            productassemblyid=f.optional(f.foreign_key("Product")),
            componentid=f.foreign_key("Product"),
            startdate=f.TIMESTAMP_DEFAULT_NOW,
            enddate=f.optional(f.TIMESTAMP),
            unitmeasurecode=f.foreign_key("UnitMeasure", f.padded(3)),
            bomlevel=f.SMALLINT,
            perassemblyqty=f.default(f.QUANTITY, "1"),
            **f.MODIFIED_DATE_FIELDS,
        ),
        rules={
            "productassemblyid": "productassemblyid != componentid",
            "enddate": "enddate > startdate",
            "bomlevel": "if(productassemblyid IS NULL, bomlevel = 0 AND perassemblyqty = 1, bomlevel >= 1)",
            "perassemblyqty": "perassemblyqty >= 1",
        },
    ),
    f.layout(
        "Culture",
        "c",
        "The languages of descriptions.",
        dict(cultureid=f.code(6), name=f.NAME, **f.MODIFIED_DATE_FIELDS),
    ),
    f.layout(
        "Document",
        "d",
        "The tree of product documents and their folders.",
        dict(
            documentnode=f.optional(f.NODE),
            documentlevel=f.computed(f.INT, "regexp_count(documentnode, '/') - 1"),
            title=f.text(50),
            owner=f.foreign_key("Employee"),
            folderflag=f.default(f.FLAG, "0"),
            filename=f.text(400),
            fileextension=f.optional(f.text(8)),
            revision=f.padded(5),
            changenumber=f.default(f.INT, "0"),
            status=f.SMALLINT,
            documentsummary=f.LONG_TEXT,
            document=f.LONG_TEXT,
            **f.AUDIT_FIELDS,
        ),
        alias_id=None,
        rules={"status": "status BETWEEN 1 AND 3"},
        unique=("rowguid",),
    ),
    f.layout(
        "ProductCategory",
        "pc",
        "The top level of the product range.",
        dict(productcategoryid=f.ID, name=f.NAME, **f.AUDIT_FIELDS),
    ),
    f.layout(
        "ProductSubcategory",
        "psc",
        "The second level of the product range.",
        dict(
            productsubcategoryid=f.ID,
            productcategoryid=f.foreign_key("ProductCategory"),
            name=f.NAME,
            **f.AUDIT_FIELDS,
        ),
    ),
    f.layout(
        "ProductModel",
        "pm",
        "Designs that products share, with their catalog and manufacturing XML.",
        dict(
            productmodelid=f.ID,
            name=f.NAME,
            catalogdescription=f.XML,
            instructions=f.XML,
            **f.AUDIT_FIELDS,
        ),
    ),
    f.layout(
        "Product",
        "p",
        "Finished goods and the parts they are made from.",
        dict(
            productid=f.ID,
            name=f.NAME,
            productnumber=f.text(25),
            makeflag=f.default(f.FLAG, "1"),
            finishedgoodsflag=f.default(f.FLAG, "1"),
            color=f.optional(f.text(15)),
            safetystocklevel=f.SMALLINT,
            reorderpoint=f.SMALLINT,
            standardcost=f.MONEY,
            listprice=f.MONEY,
            size=f.optional(f.text(5)),
            sizeunitmeasurecode=f.optional(_UNIT_MEASURE_FK),
            weightunitmeasurecode=f.optional(_UNIT_MEASURE_FK),
            weight=f.optional(f.QUANTITY),
            daystomanufacture=f.INT,
            productline=f.optional(f.code(2)),
            **{"class": f.optional(f.code(2))},
            style=f.optional(f.code(2)),
            productsubcategoryid=f.optional(f.foreign_key("ProductSubcategory")),
            productmodelid=f.optional(f.foreign_key("ProductModel")),
            sellstartdate=f.TIMESTAMP,
            sellenddate=f.optional(f.TIMESTAMP),
            discontinueddate=f.optional(f.TIMESTAMP),
            **f.AUDIT_FIELDS,
        ),
        rules={
            **positive("safetystocklevel", "reorderpoint", "weight"),
            **not_negative("standardcost", "listprice", "daystomanufacture"),
            "productline": one_of("productline", "S", "T", "M", "R"),
            "class": one_of("class", "L", "M", "H"),
            "style": one_of("style", "W", "M", "U"),
            "sellenddate": "sellenddate >= sellstartdate",
        },
    ),
    f.layout(
        "ProductCostHistory",
        "pch",
        "The standard cost of a product in each period.",
        dict(
            productid=f.foreign_key("Product"),
            **f.PERIOD_FIELDS,
            standardcost=f.MONEY,
            **f.MODIFIED_DATE_FIELDS,
        ),
        key=("productid", "startdate"),
        rules={**f.PERIOD_RULES, **not_negative("standardcost")},
    ),
    f.layout(
        "ProductDescription",
        "pd",
        "The texts that describe models.",
        dict(productdescriptionid=f.ID, description=f.text(400), **f.AUDIT_FIELDS),
    ),
    f.layout(
        "ProductDocument",
        "pdoc",
        "Which documents belong to which product.",
        dict(
            productid=f.foreign_key("Product"),
            documentnode=f.foreign_key("Document", f.NODE),
            **f.MODIFIED_DATE_FIELDS,
        ),
        key=("productid", "documentnode"),
    ),
    f.layout(
        "Location",
        "l",
        "Work centres and stock rooms, with their hourly cost and capacity.",
        dict(
            locationid=f.ID,
            name=f.NAME,
            costrate=f.MONEY_DEFAULT_ZERO,
            availability=f.default(f.QUANTITY, "0"),
            **f.MODIFIED_DATE_FIELDS,
        ),
        rules=not_negative("costrate", "availability"),
    ),
    f.layout(
        "ProductInventory",
        "pi",
        "How much of a product lies where.",
        dict(
            productid=f.foreign_key("Product"),
            locationid=f.foreign_key("Location", f.SMALLINT),
            shelf=f.text(10),
            bin=f.SMALLINT,
            quantity=f.default(f.SMALLINT, "0"),
            **f.AUDIT_FIELDS,
        ),
        key=("productid", "locationid"),
        rules={"bin": "bin BETWEEN 0 AND 100"},
    ),
    f.layout(
        "ProductListPriceHistory",
        "plph",
        "The list price of a product in each period.",
        dict(
            productid=f.foreign_key("Product"),
            **f.PERIOD_FIELDS,
            listprice=f.MONEY,
            **f.MODIFIED_DATE_FIELDS,
        ),
        key=("productid", "startdate"),
        rules={**f.PERIOD_RULES, **positive("listprice")},
    ),
    f.layout(
        "Illustration",
        "i",
        "Assembly drawings.",
        dict(illustrationid=f.ID, diagram=f.XML, **f.MODIFIED_DATE_FIELDS),
    ),
    f.layout(
        "ProductModelIllustration",
        "pmi",
        "Which drawings show which model.",
        dict(
            productmodelid=f.foreign_key("ProductModel"),
            illustrationid=f.foreign_key("Illustration"),
            **f.MODIFIED_DATE_FIELDS,
        ),
        key=("productmodelid", "illustrationid"),
        alias_id=None,
    ),
    f.layout(
        "ProductModelProductDescriptionCulture",
        "pmpdc",
        "Which text describes which model in which language.",
        dict(
            productmodelid=f.foreign_key("ProductModel"),
            productdescriptionid=f.foreign_key("ProductDescription"),
            cultureid=f.foreign_key("Culture", f.code(6)),
            **f.MODIFIED_DATE_FIELDS,
        ),
        key=("productmodelid", "productdescriptionid", "cultureid"),
        alias_id=None,
    ),
    f.layout(
        "ProductPhoto",
        "pp",
        "Photos in two sizes, carried as delivered.",
        dict(
            productphotoid=f.ID,
            thumbnailphoto=f.LONG_TEXT,
            thumbnailphotofilename=f.optional(f.text(50)),
            largephoto=f.LONG_TEXT,
            largephotofilename=f.optional(f.text(50)),
            **f.MODIFIED_DATE_FIELDS,
        ),
    ),
    f.layout(
        "ProductProductPhoto",
        "ppp",
        "Which photos show which product, and which is shown first.",
        dict(
            productid=f.foreign_key("Product"),
            productphotoid=f.foreign_key("ProductPhoto"),
            primary=f.default(f.FLAG, "0"),
            **f.MODIFIED_DATE_FIELDS,
        ),
        key=("productid", "productphotoid"),
        alias_id=None,
    ),
    f.layout(
        "ProductReview",
        "pr",
        "Ratings and comments that buyers left.",
        dict(
            productreviewid=f.ID,
            productid=f.foreign_key("Product"),
            reviewername=f.NAME,
            reviewdate=f.TIMESTAMP_DEFAULT_NOW,
            emailaddress=f.text(50),
            rating=f.INT,
            comments=f.optional(f.text(3850)),
            **f.MODIFIED_DATE_FIELDS,
        ),
        rules={"rating": "rating BETWEEN 1 AND 5"},
    ),
    f.layout(
        "ScrapReason",
        "sr",
        "Why made units get scrapped.",
        dict(scrapreasonid=f.ID, name=f.NAME, **f.MODIFIED_DATE_FIELDS),
    ),
    f.layout(
        "TransactionHistory",
        "th",
        "Recent stock movements: W made, S sold, P purchased.",
        {**_TRANSACTION_FIELDS, "productid": f.foreign_key("Product")},
        rules=_TRANSACTION_RULES,
    ),
    f.layout(
        "TransactionHistoryArchive",
        "tha",
        "Older stock movements.",
        _TRANSACTION_FIELDS,
        rules=_TRANSACTION_RULES,
    ),
    f.layout(
        "UnitMeasure",
        "um",
        "Units by code.",
        dict(unitmeasurecode=f.code(3), name=f.NAME, **f.MODIFIED_DATE_FIELDS),
    ),
    f.layout(
        "WorkOrder",
        "w",
        "Orders to make a quantity of a product.",
        dict(
            workorderid=f.ID,
            productid=f.foreign_key("Product"),
            orderqty=f.INT,
            stockedqty=f.computed(f.INT, "orderqty - scrappedqty"),
            scrappedqty=f.SMALLINT,
            **f.PERIOD_FIELDS,
            duedate=f.TIMESTAMP,
            scrapreasonid=f.optional(f.foreign_key("ScrapReason", f.SMALLINT)),
            **f.MODIFIED_DATE_FIELDS,
        ),
        rules={**positive("orderqty"), **not_negative("scrappedqty"), **f.PERIOD_RULES},
    ),
    f.layout(
        "WorkOrderRouting",
        "wr",
        "The operations of a work order, as planned and as done.",
        dict(
            workorderid=f.foreign_key("WorkOrder"),
            productid=f.ID,
            operationsequence=f.SMALLINT,
            locationid=f.foreign_key("Location", f.SMALLINT),
            scheduledstartdate=f.TIMESTAMP,
            scheduledenddate=f.TIMESTAMP,
            actualstartdate=f.optional(f.TIMESTAMP),
            actualenddate=f.optional(f.TIMESTAMP),
            actualresourcehrs=f.optional(f.HOURS),
            plannedcost=f.MONEY,
            actualcost=f.optional(f.MONEY),
            **f.MODIFIED_DATE_FIELDS,
        ),
        key=("workorderid", "productid", "operationsequence"),
        rules={
            "scheduledenddate": "scheduledenddate >= scheduledstartdate",
            "actualenddate": "actualenddate >= actualstartdate",
            **not_negative("actualresourcehrs"),
            **positive("plannedcost", "actualcost"),
        },
    ),
)
