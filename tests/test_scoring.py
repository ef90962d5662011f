"""Request validation and the rule scorer on hand-built requests."""

import datetime

T0 = datetime.datetime(2012, 1, 1, 12, 0, 0)

# requests made up for the test: (request_id, received_at, customer_id, recency, frequency, monetary_value)
REQUESTS = [
    (1, T0, "CUST-9999", 150.5, 1.0, 45.50),
    (2, T0, "CUST-0001", 5.0, 25.0, 8500.00),
    (3, T0, "C-99881", 45.0, 4.0, 150.0),
    (4, T0, "boundary", 60.0, 1.0, 1.0),
    (5, T0, "  cust-7 ", float("nan"), 2.0, -3.0),
    (6, T0, None, 10.0, 1.0, 1.0),
    (7, T0, "CUST-1", None, None, 1.0),
    (8, T0, "CUST-2", 1.0, 1.0, None),
    (8, T0, "CUST-2", 1.0, 1.0, None),
]


def test_persona_names_from_profiles_and_static_fallback(spark):
    from basketry.plans.segmentation import personas_for, profiles

    segments = spark.createDataFrame(
        [(1, 0, 10, 9, 500.0), (2, 1, 200, 1, 20.0), (3, 2, 30, 2, 40.0), (4, 5, 60, 3, 90.0)],
        "CustomerID long, Cluster int, Recency long, Frequency long, MonetaryValue double",
    )
    # persona texts made up for the test
    texts = spark.createDataFrame(
        [(0, "```\n [Big Fans] : love us\n```"), (1, None), (9, "[Ghost]: no such cluster")],
        "cluster_id int, persona_text string",
    )
    rows = {r.Cluster: r for r in profiles(segments, texts).collect()}
    assert set(rows) == {0, 1, 2, 5}
    assert rows[0].Persona == "\n [Big Fans] : love us\n"
    assert rows[1].Persona.startswith("[At Risk / Lost]: ")
    assert rows[2].Persona.startswith("[New / Promising]: ")
    assert rows[5].Persona.startswith("[Loyal Customers]: ")
    named = {r.CustomerID: r.Persona for r in personas_for(segments, profiles(segments, texts)).collect()}
    assert named == {1: "Big Fans", 2: "At Risk / Lost", 3: "New / Promising", 4: "Loyal Customers"}
    empty = spark.createDataFrame([], "Cluster int, Persona string")
    static = {r.CustomerID: r.Persona for r in personas_for(segments, empty).collect()}
    assert static == {1: "Champions", 2: "Lost / At risk", 3: "New / Promising", 4: None}
