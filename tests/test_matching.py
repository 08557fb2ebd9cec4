"""Orders and catalogue products whose names are spelled differently."""

from ordermill.operators.matching import match_orders_to_catalogue


def test_match_orders_to_catalogue(spark):
    catalogue = spark.createDataFrame(
        [("Café Mug", "Kitchen", 5.0, 10.0), ("CAFÉ MUG", "Other", 1.0, 2.0), ("Desk Lamp", "Home", 20.0, 30.0)],
        "product string, category string, min_price double, max_price double",
    )
    orders = [
        (1, "café  mug ", None, "1.00"),
        (2, "Ｄesk　Lamp", "General", "19.99"),
        (3, "desk lamp", "Mine", "30.00"),
        (4, "desklamp", None, "1.00"),
        (5, "\tDESK\nLAMP", "", "30.01"),
        (6, None, "Mine", "1.00"),
    ]
    sales = spark.createDataFrame(orders, "order_id bigint, product string, category string, price string")
    found = match_orders_to_catalogue(sales.withColumn("price", sales["price"].cast("decimal(18,2)")), catalogue)
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, "CAFÉ MUG", "Other", "within"),
        (2, "Desk Lamp", "Home", "below"),
        (3, "Desk Lamp", "Mine", "within"),
        (4, None, "General", None),
        (5, "Desk Lamp", "", "above"),
        (6, None, "Mine", None),
    ]
