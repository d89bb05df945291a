"""wagerlake: Spark-native analytics for multi-tenant gaming event data.

Every operator is a ``DataFrame -> DataFrame`` function that covers all tenants
(sites), days, experiments or principals in one logical plan. Thresholds are
parameters with sensible defaults; nothing is collected to the Spark driver.

Sub-packages:

* ``sources``   - table readers, raw-event landing and lake storage helpers
* ``functions`` - ``Column`` helpers Spark lacks (erfc, 128-bit md5 modulo,
  EWMA fold, percent change, term extraction)
* ``operators`` - KPI, feature, anomaly, risk, experiment, diagnostic,
  tenancy and text operators
* ``plans``     - end-to-end jobs composed from the operators
* ``streaming`` - Structured Streaming versions of the stream operators
"""

__version__ = "0.1.0"
