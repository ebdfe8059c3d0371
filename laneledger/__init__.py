"""Volume-tiered parcel billing on Spark.

A region's parcel count determines which of six price tiers applies, and every lane (origin to
destination) has a rate per tier. ``price_parcels`` applies those terms to a DataFrame of parcels;
``laneledger.plans`` and ``laneledger.streaming`` contain the jobs built on it.
"""

from laneledger.operators.pricing import price_parcels
from laneledger.operators.volumes import earned_tiers
from laneledger.terms import BillingPolicy, PricingTerms

__all__ = ["BillingPolicy", "PricingTerms", "earned_tiers", "price_parcels"]
