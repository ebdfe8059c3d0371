-- The headers of the finance extract.
['Legacy Shipper ID', 'Shipper Name', 'Billing Name', 'Tracking ID', 'Shipper Order Ref',
 'Order Granular Status', 'Customer Name', 'Delivery Type Name', 'Delivery Type ID',
 'Service Type', 'Service Level', 'Parcel Size ID', 'Billing Weight', 'Create Time',
 'Delivery Date', 'From City', 'From Billing Zone', 'Origin Hub', 'L1 Name', 'L2 Name', 'L3 Name',
 'To Postcode', 'To Billing Zone', 'Destination Hub', 'Delivery Fee', 'COD Value', 'COD Fee',
 'Insured Value', 'Insurance Fee', 'RTS Fee', 'Handling Fee', 'Total', 'Script ID',
 'Script Version', 'Last Calculated Date']
