"""The published tables keep their column names, order and types."""

from __future__ import annotations

from delaylens.plans.jobs import DelayTables

EXPECTED = {
    "bus": "struct<Date:date,Bus_Route:int,Time:string,Day:string,Location:string,Incident:string,"
           "Min Delay:int,Min Gap:int,Direction:string,Bus_Number:int>",
    "subway": "struct<Date:date,Time:string,Day:string,Station:string,Min Delay:int,Min Gap:int,"
              "Direction:string,Line:string,Train_Num:int,Delay_Code:string,Code_Description:string>",
    "streetcar": "struct<Date:date,Strcar_Route:int,Time:string,Day:string,Location:string,"
                 "Incident:string,Min Delay:int,Min Gap:int,Direction:string,Strcar_Number:int>",
    "road": "struct<Date:date,Time:string,Day:string,Location:string,Incident:string,Min Delay:int,"
            "Min Gap:int,Direction:string,service_type:string>",
    "all": "struct<Date:date,Time:string,Day:string,Min Delay:int,Min Gap:int,Direction:string,"
           "service_type:string>",
    "subway_undecoded": "struct<Date:date,Time:string,Day:string,Station:string,Code:string,"
                        "Min Delay:int,Min Gap:int,Direction:string,Line:string,Train_Num:int>",
}


def test_published_schemas(spark, sf001):
    t = DelayTables(spark, sf001)
    for name, schema in EXPECTED.items():
        assert getattr(t, name).schema.simpleString() == schema, name
