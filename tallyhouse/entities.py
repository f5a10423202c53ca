"""The three business entities: their raw schemas, keys and warehouse tables."""

from collections.abc import Mapping
from dataclasses import dataclass

WON = "Closed Won"
LOST = "Closed Lost"


@dataclass(frozen=True, eq=False)
class Entity:
    """Schema and table metadata for one type of exported record.

    Attributes:
        name: The entity name used in export documents and the load history.
        landing_table: The landing table that holds raw record versions.
        table: The target table in the warehouse.
        key: The business key that identifies a record across versions.
        measure: The field summed to compute a load's control total.
        fields: The raw field names and their SQL types. Dates arrive as strings.
    """

    name: str
    landing_table: str
    table: str
    key: str
    measure: str
    fields: Mapping[str, str]


OPPORTUNITIES = Entity(
    name="opportunities",
    landing_table="opportunity_rows",
    table="opportunities",
    key="opportunity_id",
    measure="amount",
    fields={
        "opportunity_id": "string",
        "name": "string",
        "customer": "string",
        "product": "string",
        "amount": "double",
        "probability": "int",
        "stage": "string",
        "region": "string",
        "sales_rep": "string",
        "created_date": "string",
        "close_date": "string",
        "actual_revenue": "double",
        "notes": "string",
        "last_modified": "string",
    },
)

FEEDBACK = Entity(
    name="feedback",
    landing_table="feedback_rows",
    table="customer_feedback",
    key="feedback_id",
    measure="rating",
    fields={
        "feedback_id": "string",
        "customer": "string",
        "feedback_type": "string",
        "rating": "int",
        "comment": "string",
        "submitted_date": "string",
        "responded": "boolean",
        "response_days": "string",
        "source": "string",
    },
)

INVENTORY = Entity(
    name="inventory",
    landing_table="inventory_rows",
    table="inventory",
    key="item_id",
    measure="quantity",
    fields={
        "item_id": "string",
        "sku": "string",
        "product": "string",
        "category": "string",
        "quantity": "int",
        "status": "string",
        "location": "string",
        "reorder_point": "int",
        "unit_cost": "double",
        "unit_price": "double",
        "last_updated": "string",
        "supplier": "string",
        "lead_time_days": "int",
    },
)

ENTITIES = (OPPORTUNITIES, FEEDBACK, INVENTORY)
ENTITY_NAMES = [entity.name for entity in ENTITIES]
