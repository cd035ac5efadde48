"""Registry of the hospital migration recipes, keyed by target table name."""

from rowferry.hospital.recipes.admissions import (
    ADMISSION_COVERAGE,
    ADMISSION_DIAGNOSES,
    ADMISSIONS,
)
from rowferry.hospital.recipes.appointments import APPOINTMENTS
from rowferry.hospital.recipes.billing import INVOICES, RECEIPTS
from rowferry.hospital.recipes.charges import CHARGES, DRUG_USAGES, ORDER_BATCHES
from rowferry.hospital.recipes.labs import LAB_HEADERS, LAB_RESULTS, LAB_SERVICES
from rowferry.hospital.recipes.patients import PATIENTS
from rowferry.hospital.recipes.screenings import COMPLAINTS, ILLNESS_HISTORY, SCREENINGS
from rowferry.hospital.recipes.visits import VISIT_COVERAGE, VISIT_DIAGNOSES, VISITS
from rowferry.plans.migration import Plan
from rowferry.sources.spec import TableSpec

RECIPES = {
    recipe.target.name: recipe
    for recipe in (
        PATIENTS,
        VISITS,
        VISIT_COVERAGE,
        VISIT_DIAGNOSES,
        SCREENINGS,
        COMPLAINTS,
        ILLNESS_HISTORY,
        APPOINTMENTS,
        ADMISSIONS,
        ADMISSION_COVERAGE,
        ADMISSION_DIAGNOSES,
        ORDER_BATCHES,
        DRUG_USAGES,
        RECEIPTS,
        INVOICES,
        CHARGES,
        LAB_HEADERS,
        LAB_RESULTS,
        LAB_SERVICES,
    )
}
