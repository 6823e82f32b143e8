"""Schemas and column groups for the order tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def table_schema(*schemas: StructType, **columns: DataType) -> StructType:
    """Concatenate ``schemas`` and append ``columns`` as nullable fields."""
    fields = [field for schema in schemas for field in schema]
    return StructType(
        fields + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# A source order: one product, with amounts in dollars and the discount as a fraction.
ORDER_SCHEMA = table_schema(
    OrderID=LongType(),
    OrderDate=StringType(),
    Year=IntegerType(),
    Month=StringType(),
    CustomerID=StringType(),
    CustomerRegion=StringType(),
    ProductCategory=StringType(),
    ProductName=StringType(),
    UnitPrice=DoubleType(),
    Quantity=LongType(),
    DiscountPct=DoubleType(),
    GrossSales=DoubleType(),
    DiscountAmount=DoubleType(),
    NetSales=DoubleType(),
    COGS=DoubleType(),
    Profit=DoubleType(),
    PaymentMethod=StringType(),
    ShippingStatus=StringType(),
)

# An order after cleaning: the date is parsed and the margin is in percent.
CLEAN_ORDER_SCHEMA = table_schema(
    **{field.name: field.dataType for field in ORDER_SCHEMA}
    | {"OrderDate": TimestampNTZType()},
    YearMonth=StringType(),
    ProfitMarginPct=DoubleType(),
)

RAW_ORDER_SCHEMA = table_schema(
    table_schema(RowSeq=LongType()), ORDER_SCHEMA, ReceivedAt=TimestampNTZType()
)

CSV_LINE_SCHEMA = table_schema(
    FileName=StringType(), LineNo=LongType(), LineText=StringType()
)

# A row's position in the source CSV files. Sorting by it orders rows by file, then by line.
SOURCE_LINE_SCHEMA = table_schema(
    FileName=StringType(), Part=LongType(), Split=LongType(), Line=LongType()
)

CORRECTION_SCHEMA = table_schema(
    table_schema(
        ChangeID=LongType(),
        ChangedAt=TimestampNTZType(),
        ReceivedAt=TimestampNTZType(),
        IsDeleted=BooleanType(),
    ),
    ORDER_SCHEMA,
)

SHIPPING_UPDATE_SCHEMA = table_schema(
    UpdateID=LongType(),
    OrderID=LongType(),
    ShippingStatus=StringType(),
    StatusAt=TimestampNTZType(),
    ReceivedAt=TimestampNTZType(),
)

UNPRICED_ORDER_SCHEMA = table_schema(
    OrderID=LongType(),
    OrderDate=StringType(),
    CustomerID=StringType(),
    ProductName=StringType(),
    UnitPrice=DoubleType(),
    Quantity=LongType(),
    DiscountPct=DoubleType(),
)

PRODUCT_SCHEMA = table_schema(
    ProductName=StringType(), ProductCategory=StringType(), UnitPrice=DoubleType()
)

ORDER_COLUMNS = tuple(ORDER_SCHEMA.names)
CLEAN_COLUMNS = tuple(CLEAN_ORDER_SCHEMA.names)
AMOUNT_COLUMNS = ("GrossSales", "DiscountAmount", "NetSales", "COGS", "Profit")
NUMBER_COLUMNS = tuple(
    field.name for field in ORDER_SCHEMA if field.dataType != StringType()
)

# Columns that the cleaning step needs to filter orders.
CLEANING_FILTER_COLUMNS = ("OrderID", "Quantity", "NetSales")

# Columns that a delivery must include for the sales reports.
REQUIRED_COLUMNS = (
    "OrderID",
    "OrderDate",
    "CustomerID",
    "CustomerRegion",
    "ProductCategory",
    "NetSales",
    "Profit",
)
