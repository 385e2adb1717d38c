"""Declared schemas of the raw deliveries and of the typed tables built from them."""

from __future__ import annotations

from pyspark.sql.types import StructType

# Raw deliveries, column order as delivered.
RAW_DDL = {
    "epi_deaths": (
        "iso_code string, continent string, location string, date date, population bigint, "
        "total_cases bigint, new_cases bigint, total_deaths bigint, new_deaths bigint, "
        "loaded_at timestamp_ntz"
    ),
    "epi_vaccinations": (
        "iso_code string, continent string, location string, date date, "
        "new_vaccinations bigint, total_vaccinations bigint, people_vaccinated bigint, "
        "loaded_at timestamp_ntz"
    ),
    "shop_orders": (
        "orderNumber bigint, orderDate date, requiredDate date, shippedDate date, "
        "status string, comments string, customerNumber bigint"
    ),
    "order_details": (
        "orderNumber bigint, productCode string, quantityOrdered int, "
        "priceEach decimal(10,2), orderLineNumber smallint"
    ),
    "products": (
        "productCode string, productName string, productLine string, productScale string, "
        "productVendor string, productDescription string, quantityInStock int, "
        "buyPrice decimal(10,2), MSRP decimal(10,2)"
    ),
    "shop_customers": (
        "customerNumber bigint, customerName string, contactLastName string, "
        "contactFirstName string, phone string, addressLine1 string, addressLine2 string, "
        "city string, state string, postalCode string, country string, "
        "salesRepEmployeeNumber bigint, creditLimit decimal(10,2)"
    ),
    "employees": (
        "employeeNumber bigint, lastName string, firstName string, extension string, "
        "email string, officeCode string, reportsTo bigint, jobTitle string"
    ),
    "offices": (
        "officeCode string, city string, phone string, addressLine1 string, "
        "addressLine2 string, state string, country string, postalCode string, "
        "territory string"
    ),
    "payments": (
        "customerNumber bigint, checkNumber string, paymentDate date, amount decimal(10,2)"
    ),
    "housing_sales": (
        "UniqueID bigint, ParcelID string, LandUse string, PropertyAddress string, "
        "SaleDate string, SalePrice int, LegalReference string, SoldAsVacant string, "
        "OwnerName string, OwnerAddress string, Acreage decimal(10,2), TaxDistrict string, "
        "LandValue int, BuildingValue int, TotalValue int, YearBuilt smallint, "
        "Bedrooms smallint, FullBath smallint, HalfBath smallint"
    ),
    "movies": (
        "name string, rating string, genre string, year bigint, released string, "
        "score double, votes double, director string, writer string, star string, "
        "country string, budget double, gross double, company string, runtime double"
    ),
}

# The cleaned property-sales table, in its declared column order.
HOUSING_CLEAN_DDL = (
    "UniqueID bigint, ParcelID string, LandUse string, PropertySplitAddress string, "
    "PropertySplitCity string, SaleDateConverted date, SalePrice int, LegalReference string, "
    "SoldAsVacant string, OwnerName string, OwnerSplitAddress string, OwnerSplitCity string, "
    "OwnerSplitState string, Acreage decimal(10,2), LandValue int, BuildingValue int, "
    "TotalValue int, YearBuilt smallint, Bedrooms smallint, FullBath smallint, "
    "HalfBath smallint"
)

# The typed property-sales table that conforming rows are written to: text
# lengths, the vacancy enumeration and the year range of the declared table.
HOUSING_TYPED_DDL = (
    "UniqueID BIGINT, ParcelID VARCHAR(50), LandUse VARCHAR(100), "
    "PropertySplitAddress VARCHAR(255), PropertySplitCity VARCHAR(100), "
    "SaleDateConverted DATE, SalePrice INT, LegalReference VARCHAR(100), "
    "SoldAsVacant VARCHAR(3), OwnerName VARCHAR(255), OwnerSplitAddress VARCHAR(255), "
    "OwnerSplitCity VARCHAR(100), OwnerSplitState VARCHAR(2), Acreage DECIMAL(10,2), "
    "LandValue INT, BuildingValue INT, TotalValue INT, YearBuilt SMALLINT, "
    "Bedrooms TINYINT, FullBath TINYINT, HalfBath TINYINT"
)

# The session snapshot of running vaccinations.
VACCINATION_SNAPSHOT_DDL = (
    "continent VARCHAR(225), location VARCHAR(225), DATE TIMESTAMP_NTZ, "
    "Population BIGINT, New_vaccination BIGINT, RollingPeopleVaccinated BIGINT"
)


def raw_schema(name: str) -> StructType:
    """The declared schema of raw table ``name``."""
    return StructType.fromDDL(RAW_DDL[name])


def column_names(ddl: str) -> list[str]:
    """Column names of a ``name type, ...`` list, in order (no session needed)."""
    names, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(ddl[start:i].split()[0])
            start = i + 1
    return names
