"""Declared data model of the marketplace: tables, columns, keys, domains and rules.

Everything that ingest, validation and change propagation need is declared here once:
column types, which columns are required, text bounds, column defaults, primary keys,
unique keys, enum domains, row checks (as SQL predicates) and references between tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
BOOL = T.BooleanType()
TS = T.TimestampType()
STR = T.StringType()
MONEY = T.DecimalType(12, 2)
DEC10 = T.DecimalType(10, 2)
RATE = T.DecimalType(5, 2)
RATING = T.DecimalType(2, 1)

# Value that marks a coupon without a usage limit.
NO_USAGE_LIMIT = 2147483646

# Marker for a default taken from the clock at insert time.
NOW = "now"


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    required: bool = True
    bound: int | None = None
    default: object = None


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    generated_key: bool = False
    carried: bool = True

    @property
    def schema(self) -> T.StructType:
        """Read schema: every column nullable, because raw files may break the rules; whether a
        column is required is checked by the audits, not by the reader."""
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name}.{name}")


def _c(name, dtype, required=True, bound=None, default=None):
    return Column(name, dtype, required, bound, default)


TABLES: dict[str, Table] = {
    t.name: t
    for t in [
        Table("user_account", (
            _c("user_id", LONG), _c("username", STR, bound=50), _c("email", STR, bound=120),
            _c("password_hash", STR, bound=255), _c("first_name", STR, bound=50),
            _c("last_name", STR, bound=50), _c("phone", STR, False, 25),
            _c("registration_date", TS, default=NOW), _c("rating", RATING, False),
        ), ("user_id",), (("username",), ("email",)), True),
        Table("address", (
            _c("address_id", LONG), _c("user_id", LONG), _c("street", STR, bound=255),
            _c("city", STR, bound=100), _c("state", STR, False, 100), _c("zip_code", STR, bound=20),
            _c("country", STR, bound=100), _c("is_inventory", BOOL, default=False),
            _c("inventory_ids", T.ArrayType(LONG), False),
        ), ("address_id",), (), True, False),
        Table("category", (
            _c("category_id", LONG), _c("category_name", STR, bound=120),
            _c("category_description", STR, False), _c("parent_category_id", LONG, False),
        ), ("category_id",), (("category_name",),), True),
        Table("item", (
            _c("item_id", LONG), _c("seller_id", LONG), _c("category_id", LONG, False),
            _c("title", STR, False, 200), _c("description", STR, False), _c("condition", STR),
            _c("start_price", MONEY), _c("reserve_price", MONEY, False),
            _c("current_price", MONEY, default=0), _c("start_time", TS, default=NOW),
            _c("end_time", TS), _c("status", STR, default="draft"),
        ), ("item_id",), (), True),
        Table("cart", (
            _c("cart_id", LONG), _c("user_id", LONG), _c("status", STR, default="active"),
            _c("created_at", TS, default=NOW), _c("updated_at", TS, default=NOW),
        ), ("cart_id", "updated_at"), (), True),
        Table("cart_item", (
            _c("cart_id", LONG), _c("item_id", LONG), _c("added_at", TS, default=NOW),
            _c("desired_quantity", INT, default=1), _c("price_at_addition", MONEY),
        ), ("cart_id", "item_id")),
        Table("inventory", (
            _c("inventory_id", LONG), _c("address_id", LONG),
        ), ("inventory_id",), (), True, False),
        Table("inventory_item", (
            _c("inventory_id", LONG), _c("item_id", LONG), _c("quantity", INT),
            _c("sku", STR, False, 80),
        ), ("inventory_id", "item_id"), (), False, False),
        Table("message", (
            _c("message_id", LONG), _c("sender_id", LONG), _c("receiver_id", LONG),
            _c("message_content", STR), _c("sent_time", TS, default=NOW),
            _c("message_status", STR, default="sent"),
        ), ("message_id",), (), True),
        Table("wishlist", (
            _c("user_id", LONG), _c("item_id", LONG), _c("saved_at", TS, default=NOW),
        ), ("user_id", "item_id"), (), False, False),
        Table("seller_profile", (
            _c("user_id", LONG), _c("business_name", STR, False, 120),
            _c("business_description", STR, False), _c("is_verified", BOOL, default=False),
            _c("profile_image_url", STR, False),
        ), ("user_id",), (), False, False),
        Table("bid", (
            _c("bid_id", LONG), _c("item_id", LONG), _c("bidder_id", LONG),
            _c("bid_amount", MONEY), _c("bid_time", TS, default=NOW),
        ), ("bid_id",), (), True),
        Table("wallet", (
            _c("wallet_id", LONG), _c("user_id", LONG), _c("balance", MONEY, default=0),
            _c("last_updated", TS, default=NOW),
        ), ("wallet_id",), (("user_id",),), True, False),
        Table("discount_code", (
            _c("coupon_id", LONG), _c("item_id", LONG, False), _c("code", STR, bound=80),
            _c("discount_type", STR), _c("discount_value", DEC10),
            _c("expiration_date", TS, False), _c("min_order_amount", DEC10, False),
            _c("usage_count", INT, default=0), _c("usage_limit", INT, default=NO_USAGE_LIMIT),
        ), ("coupon_id",), (("code",),), True),
        Table("customer_order", (
            _c("order_id", LONG), _c("cart_id", LONG), _c("buyer_id", LONG),
            _c("order_date", TS, default=NOW), _c("coupon_id", LONG, False),
            _c("order_status", STR, default="pending"),
        ), ("order_id",), (), True),
        Table("tax", (
            _c("tax_id", LONG), _c("country", STR, bound=100), _c("state", STR, False, 100),
            _c("tax_rate", RATE), _c("is_active", BOOL, default=True),
        ), ("tax_id",), (("country", "state"),), True, False),
        Table("payment_transaction", (
            _c("payment_id", LONG), _c("order_id", LONG), _c("amount", MONEY),
            _c("payment_date", TS, default=NOW), _c("payment_status", STR, default="pending"),
        ), ("payment_id",), (), True),
        Table("wallet_transaction", (
            _c("wallet_tx_id", LONG), _c("wallet_id", LONG), _c("user_id", LONG), _c("tx_type", STR),
            _c("amount", MONEY), _c("payment_id", LONG, False), _c("tx_time", TS, default=NOW),
            _c("status", STR, default="pending"), _c("description", STR, False),
        ), ("wallet_tx_id",), (), True, False),
        Table("shipping", (
            _c("shipping_id", LONG), _c("order_id", LONG), _c("shipping_address_id", LONG),
            _c("shipping_method", STR, False, 60), _c("shipping_cost", DEC10, False),
            _c("shipping_date", TS, False), _c("delivery_date", TS, False),
            _c("tracking_number", STR, False, 120), _c("shipping_status", STR, default="pending"),
        ), ("shipping_id",), (), True),
        Table("viewed_items", (
            _c("viewed_item_id", LONG), _c("user_id", LONG), _c("item_id", LONG, False),
            _c("save_date", TS, default=NOW),
        ), ("viewed_item_id",), (), True),
        Table("checkout_requests", (
            _c("request_id", LONG), _c("cart_id", LONG), _c("requested_at", TS), _c("coupon_id", LONG, False),
            _c("shipping_address_id", LONG), _c("shipping_method", STR, False, 60), _c("shipping_cost", DEC10, False),
        ), ("request_id",), (), False, False),
        Table("order_updates", (
            _c("update_id", LONG), _c("order_id", LONG), _c("update_time", TS), _c("order_status", STR),
        ), ("update_id",), (), False, False),
    ]
}

# The twelve tables that the nightly load carries and audits as a whole.
CARRIED = [name for name, t in TABLES.items() if t.carried]

# Enum domains, values in declared order: (table, column) -> allowed values.
ENUMS: dict[tuple[str, str], tuple[str, ...]] = {
    ("item", "condition"): ("new", "used", "refurbished", "other"),
    ("item", "status"): ("draft", "active", "ended", "sold", "cancelled"),
    ("payment_transaction", "payment_status"): ("pending", "paid", "refunded", "cancelled"),
    ("shipping", "shipping_status"): ("pending", "shipped", "delivered", "returned"),
    ("customer_order", "order_status"): ("pending", "paid", "shipped", "delivered", "cancelled"),
    ("discount_code", "discount_type"): ("percentage", "fixed"),
    ("message", "message_status"): ("sent", "delivered", "seen"),
    ("wallet_transaction", "tx_type"): ("deposit", "payment", "refund"),
    ("wallet_transaction", "status"): ("pending", "completed", "failed"),
    ("cart", "status"): ("active", "ordered", "cancelled"),
}

# Declared row checks as SQL predicates: (table, rule name, predicate).
# Only a predicate that is false violates; NULL passes.
ROW_RULES: list[tuple[str, str, str]] = [
    ("user_account", "rating_range", "rating BETWEEN 0 AND 5"),
    ("item", "start_price_positive", "start_price > 0"),
    ("item", "reserve_at_least_start", "reserve_price >= start_price"),
    ("item", "end_after_start", "end_time > start_time"),
    ("cart_item", "quantity_positive", "desired_quantity > 0"),
    ("cart_item", "price_not_negative", "price_at_addition >= 0"),
    ("inventory_item", "quantity_not_negative", "quantity >= 0"),
    ("bid", "bid_amount_positive", "bid_amount > 0"),
    ("wallet", "balance_not_negative", "balance >= 0"),
    ("discount_code", "discount_value_positive", "discount_value > 0"),
    ("discount_code", "usage_count_not_negative", "usage_count >= 0"),
    ("discount_code", "usage_limit_positive", "usage_limit > 0"),
    ("tax", "tax_rate_range", "tax_rate BETWEEN 0 AND 100"),
    ("payment_transaction", "amount_positive", "amount > 0"),
    ("wallet_transaction", "amount_positive", "amount > 0"),
    ("shipping", "shipping_cost_not_negative", "shipping_cost >= 0"),
]


@dataclass(frozen=True)
class Reference:
    """A reference from a child column to a parent key, with its delete and update actions."""

    child: str
    column: str
    parent: str
    parent_column: str
    on_delete: str  # "cascade", "restrict" or "set_null"
    follows_key_change: bool = False


REFERENCES: list[Reference] = [
    Reference("address", "user_id", "user_account", "user_id", "cascade"),
    Reference("category", "parent_category_id", "category", "category_id", "set_null", True),
    Reference("item", "seller_id", "user_account", "user_id", "restrict", True),
    Reference("item", "category_id", "category", "category_id", "set_null", True),
    Reference("cart", "user_id", "user_account", "user_id", "cascade"),
    Reference("cart_item", "cart_id", "cart", "cart_id", "cascade"),
    Reference("cart_item", "item_id", "item", "item_id", "restrict"),
    Reference("inventory", "address_id", "address", "address_id", "restrict"),
    Reference("inventory_item", "inventory_id", "inventory", "inventory_id", "cascade"),
    Reference("inventory_item", "item_id", "item", "item_id", "cascade"),
    Reference("message", "sender_id", "user_account", "user_id", "cascade"),
    Reference("message", "receiver_id", "user_account", "user_id", "cascade"),
    Reference("wishlist", "user_id", "user_account", "user_id", "cascade"),
    Reference("wishlist", "item_id", "item", "item_id", "cascade"),
    Reference("seller_profile", "user_id", "user_account", "user_id", "cascade"),
    Reference("bid", "item_id", "item", "item_id", "cascade"),
    Reference("bid", "bidder_id", "user_account", "user_id", "restrict"),
    Reference("wallet", "user_id", "user_account", "user_id", "cascade"),
    Reference("discount_code", "item_id", "item", "item_id", "cascade"),
    Reference("customer_order", "cart_id", "cart", "cart_id", "restrict"),
    Reference("customer_order", "buyer_id", "user_account", "user_id", "restrict"),
    Reference("customer_order", "coupon_id", "discount_code", "coupon_id", "set_null", True),
    Reference("payment_transaction", "order_id", "customer_order", "order_id", "cascade"),
    Reference("wallet_transaction", "wallet_id", "wallet", "wallet_id", "cascade"),
    Reference("wallet_transaction", "user_id", "user_account", "user_id", "cascade"),
    Reference("wallet_transaction", "payment_id", "payment_transaction", "payment_id", "set_null", True),
    Reference("shipping", "order_id", "customer_order", "order_id", "cascade"),
    Reference("shipping", "shipping_address_id", "address", "address_id", "restrict"),
    Reference("viewed_items", "user_id", "user_account", "user_id", "cascade"),
    Reference("viewed_items", "item_id", "item", "item_id", "set_null"),
]


def carried_references(tables=None) -> list[Reference]:
    """References whose child and parent are both among the given (default: carried) tables."""
    names = set(tables or CARRIED)
    return [r for r in REFERENCES if r.child in names and r.parent in names]


@dataclass
class Snapshot:
    """A named set of table frames; a change returns a new snapshot."""

    frames: dict = field(default_factory=dict)

    def __getitem__(self, name):
        return self.frames[name]

    def __contains__(self, name):
        return name in self.frames

    def replace(self, **frames) -> "Snapshot":
        merged = dict(self.frames)
        merged.update(frames)
        return Snapshot(merged)
