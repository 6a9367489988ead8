"""Column descriptions. A column name has the same meaning in every model, so each is documented once."""

from __future__ import annotations

from collections.abc import Iterable

_COLUMN_DESCRIPTIONS = {
    "amount_eur": "What the buyer paid, in euros.",
    "brand": "Maker of the listed item.",
    "buyer_id": "User who bought the item.",
    "category": "Top-level category of the listing.",
    "city": "Town of the item; in user models, the town where the user lives.",
    "condition": "State of wear that the seller gave.",
    "created_at": "When the record came into being, in UTC.",
    "current_price_eur": "Asking price of the listing's newest version, in euros.",
    "event_date": "UTC date of occurred_at.",
    "event_id": "Identifies one action of a user on a listing.",
    "event_type": "Kind of action: view, favorite, message or bid.",
    "extracted_at": "Time of the full extract that opened this history row.",
    "fee_eur": "The platform's share of the sale, in euros.",
    "hours_on_market": "Whole hours from placing the listing to its newest change.",
    "hours_to_sell": "Whole hours from placing the listing to the sale; null if the listing is unknown.",
    "is_sold": "Whether the listing's status is sold.",
    "kyc_verified": "Whether the user's identity has been checked.",
    "lifetime_listings": "Number of listings, of any status, of which the user is the seller.",
    "lifetime_sales": "Number of sales in which the user is the seller.",
    "listing_id": "Identifies a listing.",
    "load_id": "Loader run that delivered the row; a higher one is later.",
    "occurred_at": "When the action took place, in UTC.",
    "payment_method": "How the buyer paid.",
    "price_eur": "Asking price, in euros.",
    "province": "Province where the user lives.",
    "registered_at": "When the user signed up, in UTC.",
    "seller_id": "User who offered the item.",
    "session_id": "Session as the source reported it: one user in one clock hour.",
    "sold_at": "When the sale was made, in UTC.",
    "sold_date": "UTC date of sold_at.",
    "status": "Stage of the listing: active, sold or removed.",
    "subcategory": "Kind of item within the category.",
    "title": "Headline of the listing.",
    "transaction_id": "Identifies a sale.",
    "updated_at": "When the source last changed the record, in UTC.",
    "user_id": "Identifies a user.",
    "username": "Public name of the user; not unique.",
    "valid_from": "Start of the time in which this row held, inclusive.",
    "valid_to": "End of the time in which this row held, exclusive; null while it still holds.",
}


def describe_columns(names: Iterable[str]) -> dict[str, str]:
    """Return the description of each column, in the given order. Every model column must have a description."""
    return {name: _COLUMN_DESCRIPTIONS[name] for name in names}
