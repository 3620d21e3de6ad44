"""The reuse analysis: for every request, spare stock to use instead of manufacturing.

One lazy plan covers both tiers for all requests at once:

    item rows + plan totals + stock on hand -> position -> surplus -> first surplus
    demand -+-> tier 1 (first surplus of the same item, other variant) ---+-> union -> review
            +-> unmet -> probes -> family candidates -> grid search -> pick -+

`ReuseAnalysis` builds each intermediate once so the named results share them.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reusekit import params
from reusekit.operators import dimensions, similarity, stock, substitutes
from reusekit.operators.demand import component_demand
from reusekit.operators.items import similarity_candidates
from reusekit.session import materialize
from reusekit.sources.tables import Tables


class ReuseAnalysis:
    """All stages of the reuse analysis over one bundle of tables."""

    def __init__(
        self,
        t: Tables,
        as_of: dt.datetime = params.AS_OF,
        company_id: int = params.COMPANY_ID,
        radius: int = params.RADIUS,
        k: int = params.K,
        decisions: DataFrame | None = None,
        excluded: DataFrame | None = None,
    ):
        """`excluded` holds pairs (item_code, sub_item_code) that the similar-item search must not make."""
        self.t = t
        self.as_of = as_of
        self.company_id = company_id
        self.radius = radius
        self.k = k
        self._decisions = decisions
        self.excluded = excluded

    @cached_property
    def position(self) -> DataFrame:
        return stock.stock_position(self.t, self.as_of, self.company_id)

    @cached_property
    def surplus(self) -> DataFrame:
        # Read by the first-surplus pick, the unmet test and the substitute pick.
        return materialize(stock.surplus(self.position), "surplus")

    @cached_property
    def first_surplus(self) -> DataFrame:
        return stock.first_surplus(self.surplus)

    @cached_property
    def demand(self) -> DataFrame:
        # Read by both tiers and by the probes of the second.
        return materialize(component_demand(self.t), "demand")

    @cached_property
    def variant_proposals(self) -> DataFrame:
        return substitutes.variant_substitutes(self.demand, self.first_surplus)

    @cached_property
    def unmet(self) -> DataFrame:
        return substitutes.unmet_demand(self.demand, self.surplus)

    @cached_property
    def probes(self) -> DataFrame:
        # Read by the family match and the grid search; one row per requested item.
        return materialize(similarity.unmet_probes(self.t, self.unmet), "probes")

    @cached_property
    def probe_dimensions(self) -> DataFrame:
        return dimensions.item_dimensions(self.t)

    @cached_property
    def candidates(self) -> DataFrame:
        # Read by the family match and for their measures.
        return materialize(similarity_candidates(self.t), "candidates")

    @cached_property
    def candidate_dimensions(self) -> DataFrame:
        return dimensions.candidate_dimensions(self.t, self.candidates)

    @cached_property
    def family_candidates(self) -> DataFrame:
        return similarity.family_candidates(self.probes, self.candidates)

    @cached_property
    def similar(self) -> DataFrame:
        return similarity.nearest_candidates(
            self.probes, self.probe_dimensions, self.family_candidates, self.candidate_dimensions,
            radii=(self.radius,), k=self.k, exclude_self=False, excluded=self.excluded,
        )

    def similar_widening(self, radii=params.WIDENING_RADII) -> DataFrame:
        return similarity.nearest_candidates(
            self.probes, self.probe_dimensions, self.family_candidates, self.candidate_dimensions,
            radii=radii, k=self.k, exclude_self=True, excluded=self.excluded,
        )

    @cached_property
    def picks(self) -> DataFrame:
        return substitutes.pick_substitute(self.similar, self.first_surplus)

    @cached_property
    def similar_proposals(self) -> DataFrame:
        return substitutes.similar_substitutes(self.unmet, self.picks, self.probes)

    @cached_property
    def combined(self) -> DataFrame:
        return substitutes.combine_proposals(self.variant_proposals, self.similar_proposals)

    @cached_property
    def decisions(self) -> DataFrame:
        return self._decisions if self._decisions is not None else self.t.review_decisions

    @cached_property
    def reviewed(self) -> DataFrame:
        return substitutes.apply_review(self.combined, self.decisions)

    @cached_property
    def unmet_with_dimensions(self) -> DataFrame:
        dims = self.probe_dimensions
        return self.unmet.join(dims, "item_code", "left").select(*self.unmet.columns, "x", "y", "z")

    @cached_property
    def summary(self) -> DataFrame:
        return substitutes.proposal_summary(self.demand, self.reviewed)


def reuse_proposals(t: Tables, as_of: dt.datetime = params.AS_OF, company_id: int = params.COMPANY_ID) -> DataFrame:
    """Reviewed proposals of both tiers, at most one per demand row."""
    return ReuseAnalysis(t, as_of, company_id).reviewed
