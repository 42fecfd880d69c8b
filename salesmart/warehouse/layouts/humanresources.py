"""Fields, keys and validation rules for the human resources extracts. ``{as_of}`` in a rule is the validation date."""

from salesmart.operators.quality import one_of
from salesmart.warehouse.layouts import fields as f

LAYOUTS = (
    f.layout(
        "Department",
        "d",
        "Departments and the groups they belong to.",
        dict(
            departmentid=f.ID, name=f.NAME, groupname=f.NAME, **f.MODIFIED_DATE_FIELDS
        ),
    ),
    f.layout(
        "Employee",
        "e",
        "Present and former employees, with their position in the organisation.",
        dict(
            businessentityid=f.foreign_key("Person"),
            nationalidnumber=f.text(15),
            loginid=f.text(256),
            organizationnode=f.optional(f.NODE),
            organizationlevel=f.computed(
                f.INT, "regexp_count(organizationnode, '/') - 1"
            ),
            jobtitle=f.text(50),
            birthdate=f.DATE,
            maritalstatus=f.code(1),
            gender=f.code(1),
            hiredate=f.DATE,
            salariedflag=f.default(f.FLAG, "1"),
            vacationhours=f.default(f.SMALLINT, "0"),
            sickleavehours=f.default(f.SMALLINT, "0"),
            currentflag=f.default(f.FLAG, "1"),
            **f.AUDIT_FIELDS,
        ),
        rules={
            "birthdate": "birthdate BETWEEN DATE '1930-01-01' AND DATE '{as_of}' - INTERVAL 18 YEARS",
            "maritalstatus": one_of("maritalstatus", "M", "S"),
            "gender": one_of("gender", "M", "F"),
            "hiredate": "hiredate BETWEEN DATE '1996-07-01' AND DATE '{as_of}' + 1",
            "vacationhours": "vacationhours BETWEEN -40 AND 240",
            "sickleavehours": "sickleavehours BETWEEN 0 AND 120",
        },
    ),
    f.layout(
        "EmployeeDepartmentHistory",
        "edh",
        "Employees' spells in a department and shift; an open one has no end date.",
        dict(
            businessentityid=f.foreign_key("Employee"),
            departmentid=f.foreign_key("Department", f.SMALLINT),
            shiftid=f.foreign_key("Shift", f.SMALLINT),
            startdate=f.DATE,
            enddate=f.optional(f.DATE),
            **f.MODIFIED_DATE_FIELDS,
        ),
        key=("businessentityid", "startdate", "departmentid", "shiftid"),
        rules=f.PERIOD_RULES,
    ),
    f.layout(
        "EmployeePayHistory",
        "eph",
        "Every change to an employee's hourly rate.",
        dict(
            businessentityid=f.foreign_key("Employee"),
            ratechangedate=f.TIMESTAMP,
            rate=f.MONEY,
            payfrequency=f.SMALLINT,
            **f.MODIFIED_DATE_FIELDS,
        ),
        key=("businessentityid", "ratechangedate"),
        rules={
            "rate": "rate BETWEEN 6.50 AND 200",
            "payfrequency": "payfrequency IN (1, 2)",
        },
    ),
    f.layout(
        "JobCandidate",
        "jc",
        "Applicants and their resumes, linked to an employee once hired.",
        dict(
            jobcandidateid=f.ID,
            businessentityid=f.optional(f.foreign_key("Employee")),
            resume=f.XML,
            **f.MODIFIED_DATE_FIELDS,
        ),
    ),
    f.layout(
        "Shift",
        "s",
        "The shifts and their hours.",
        dict(
            shiftid=f.ID,
            name=f.NAME,
            starttime=f.TIME,
            endtime=f.TIME,
            **f.MODIFIED_DATE_FIELDS,
        ),
    ),
)
