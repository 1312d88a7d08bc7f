SELECT row_no, rtp, volatility_label, risk_tier FROM {{typed_catalog}}
